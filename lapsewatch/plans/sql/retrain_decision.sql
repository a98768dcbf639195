-- uses: weekly_feature_watch, prediction_outcomes
WITH releases AS (
    SELECT min(logged_at) AS released FROM serving_log GROUP BY model_version
), signals AS (
    SELECT week,
           coalesce((SELECT bool_or(drift_detected) FROM weekly_feature_watch f WHERE f.week = w.week), false) AS drift,
           (SELECT 2 * sum(is_churn * predicted_churn) / greatest(sum(is_churn + predicted_churn), 1)
            FROM prediction_outcomes WHERE date_trunc('week', logged_at + INTERVAL 90 DAY)::DATE = w.week) AS f1,
           (SELECT max(released) FROM releases WHERE released < w.week + 7) AS released_at
    FROM (SELECT DISTINCT date_trunc('week', logged_at)::DATE AS week FROM serving_log) w
)
SELECT week, drift, f1, coalesce(0.817 - f1 > 0.05, false) AS f1_dropped, released_at,
       released_at + INTERVAL 1 MONTH < week + 7 AS month_elapsed, drift OR f1_dropped OR month_elapsed AS retrain
FROM signals
