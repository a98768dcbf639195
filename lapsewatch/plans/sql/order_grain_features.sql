-- uses: training_table, order_history
WITH observed AS (
    SELECT * FROM order_history WHERE ts >= s - INTERVAL 180 DAY AND ts < s
), by_order AS (
    SELECT customer_unique_id, mode(customer_state ORDER BY customer_state) AS state FROM observed GROUP BY ALL
), by_item AS (
    SELECT customer_unique_id, count(*) AS items, avg(freight_value) FILTER (isfinite(freight_value)) AS freight,
           mode(product_category_name ORDER BY product_category_name) AS category
    FROM observed JOIN (SELECT DISTINCT * FROM order_items) USING (order_id) LEFT JOIN products USING (product_id)
    GROUP BY ALL
), by_payment AS (
    SELECT customer_unique_id, sum(payment_value) FILTER (isfinite(payment_value)) AS paid,
           count(DISTINCT order_id) FILTER (isfinite(payment_value)) AS paid_orders,
           mode(payment_type ORDER BY payment_type) AS payment_type
    FROM observed JOIN (SELECT DISTINCT * FROM order_payments) USING (order_id)
    GROUP BY ALL
)
SELECT customer_unique_id, recency, frequency, coalesce(paid, 0) AS monetary,
       paid / nullif(paid_orders, 0) AS avg_order_value, coalesce(items, 0) AS total_items_purchased,
       num_unique_products, freight AS avg_freight_value, time_since_first_purchase_days,
       order_velocity_per_month, avg_review_score, coalesce(state, 'unknown') AS customer_state,
       coalesce(category, 'unknown') AS most_frequent_product_category,
       coalesce(payment_type, 'unknown') AS payment_type_mode, is_churn
FROM training_table
JOIN by_order USING (customer_unique_id)
LEFT JOIN by_item USING (customer_unique_id)
LEFT JOIN by_payment USING (customer_unique_id)
