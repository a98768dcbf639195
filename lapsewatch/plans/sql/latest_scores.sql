SELECT * FROM serving_log
WHERE churn_probability BETWEEN 0 AND 1 AND customer_unique_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_unique_id ORDER BY logged_at DESC, log_id DESC) = 1
