-- uses: latest_scores
WITH segments AS (
    SELECT churn_probability AS p, unnest(['customer_state', 'payment_type_mode']) AS dimension,
           unnest([features.customer_state, features.payment_type_mode]) AS logged
    FROM latest_scores
)
SELECT dimension, coalesce(logged, 'unknown') AS segment, count(*) AS n_customers,
       count(*) FILTER (p > 0.5) AS predicted_churners, count(*) FILTER (p > 0.8) AS high_risk_customers,
       avg(p) AS avg_churn_probability
FROM segments
GROUP BY dimension, segment
