-- uses: latest_scores
SELECT customer_state,
       row_number() OVER (PARTITION BY customer_state ORDER BY churn_probability DESC, customer_unique_id)::INT AS rank,
       customer_unique_id, churn_probability
FROM (SELECT *, coalesce(features.customer_state, 'unknown') AS customer_state FROM latest_scores)
QUALIFY rank <= 10
