-- uses: transaction_view
SELECT * FROM transaction_view
WHERE customer_unique_id IN (
    SELECT customer_unique_id FROM serving_log WHERE churn_probability > 0.8 AND churn_probability <= 1
)
