-- uses: prediction_outcomes, logged_features
WITH classified AS (
    SELECT coalesce(customer_state, 'unknown') AS customer_state, recency, frequency, monetary,
           (is_churn <> predicted_churn)::INT AS wrong,
           CASE WHEN predicted_churn = 1 THEN if(is_churn = 1, 'true_positive', 'false_positive')
                ELSE if(is_churn = 1, 'false_negative', 'true_negative') END AS outcome
    FROM prediction_outcomes JOIN logged_features USING (log_id)
)
SELECT customer_state, outcome, count(*) AS n, count(*) / sum(count(*)) OVER w AS share,
       sum(sum(wrong)) OVER w / sum(count(*)) OVER w AS state_error_rate,
       avg(recency) AS avg_recency, avg(frequency) AS avg_frequency, avg(monetary) AS avg_monetary
FROM classified
GROUP BY customer_state, outcome
WINDOW w AS (PARTITION BY customer_state)
