-- uses: customer_orders
SELECT log_id, customer_unique_id, logged_at, model_version, churn_probability,
       (churn_probability > 0.5)::INT AS predicted_churn,
       (NOT EXISTS (
           SELECT 1 FROM customer_orders o
           WHERE o.customer_unique_id = e.customer_unique_id AND ts BETWEEN logged_at AND logged_at + INTERVAL 90 DAY
       ))::INT AS is_churn
FROM (SELECT DISTINCT ON (log_id) * FROM serving_log) e
WHERE churn_probability BETWEEN 0 AND 1 AND customer_unique_id IS NOT NULL
  AND logged_at + INTERVAL 90 DAY <= (SELECT max(order_purchase_timestamp) FROM shop_orders)
