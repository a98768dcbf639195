-- uses: prediction_outcomes
SELECT model_version, date_trunc('month', logged_at)::DATE AS month,
       count(*) FILTER (predicted_churn = 1 AND is_churn = 1) AS true_positives,
       count(*) FILTER (predicted_churn = 1 AND is_churn = 0) AS false_positives,
       10 * (true_positives + false_positives) AS cost, 60 * true_positives AS value_saved, value_saved - cost AS profit
FROM prediction_outcomes
GROUP BY model_version, month
