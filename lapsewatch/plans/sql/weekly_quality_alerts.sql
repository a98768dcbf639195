-- uses: prediction_outcomes
WITH weekly AS (
    SELECT date_trunc('week', logged_at)::DATE AS week, count(*) AS n,
           coalesce(avg(is_churn) FILTER (predicted_churn = 1), 0) AS "precision",
           coalesce(avg(predicted_churn) FILTER (is_churn = 1), 0) AS recall, avg(predicted_churn) AS churn_rate
    FROM prediction_outcomes GROUP BY week
)
SELECT w.*, round(w.churn_rate / nullif(earlier.churn_rate, 0) - 1, 9) AS rate_change,
       w."precision" < 0.75 AS low_precision, w.recall < 0.70 AS low_recall,
       coalesce(abs(rate_change) > 0.1, false) AS rate_alert
FROM weekly w LEFT JOIN weekly earlier ON earlier.week = w.week - 7
