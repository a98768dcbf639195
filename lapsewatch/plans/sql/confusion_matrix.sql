-- uses: prediction_outcomes
WITH cells AS (
    SELECT model_version, unnest([0, 0, 1, 1]) AS is_churn, unnest([0, 1, 0, 1]) AS predicted_churn
    FROM (SELECT DISTINCT model_version FROM prediction_outcomes)
)
SELECT model_version, is_churn, predicted_churn, count(log_id) AS n
FROM cells LEFT JOIN prediction_outcomes USING (model_version, is_churn, predicted_churn)
GROUP BY ALL
