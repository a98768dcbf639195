-- The area is the Mann-Whitney statistic over mid-ranks.
-- uses: prediction_outcomes
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY model_version ORDER BY churn_probability)
              + (count(*) OVER (PARTITION BY model_version, churn_probability) - 1) / 2 AS mid_rank
    FROM prediction_outcomes
)
SELECT model_version, count(*) AS n, avg((is_churn = predicted_churn)::INT) AS accuracy,
       coalesce(avg(is_churn) FILTER (predicted_churn = 1), 0) AS "precision",
       coalesce(avg(predicted_churn) FILTER (is_churn = 1), 0) AS recall,
       coalesce(2 * sum(is_churn * predicted_churn) / nullif(sum(is_churn + predicted_churn), 0), 0) AS f1,
       (sum(mid_rank * is_churn) - sum(is_churn) * (sum(is_churn) + 1) / 2)
           / nullif(sum(is_churn) * sum(1 - is_churn), 0) AS roc_auc
FROM ranked
GROUP BY model_version
