-- uses: prediction_outcomes
SELECT model_version, churn_probability AS threshold, [sum(is_churn), sum(1 - is_churn)] AS step,
       sum(sum(is_churn)) OVER downward::BIGINT AS true_positives,
       sum(sum(1 - is_churn)) OVER downward::BIGINT AS false_positives,
       sum(sum(is_churn)) OVER whole::BIGINT AS churned, sum(sum(1 - is_churn)) OVER whole::BIGINT AS retained
FROM prediction_outcomes
GROUP BY model_version, churn_probability
WINDOW whole AS (PARTITION BY model_version), downward AS (PARTITION BY model_version ORDER BY churn_probability DESC)
