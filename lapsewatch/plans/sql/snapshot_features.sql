-- The labelled features at the training snapshot, at the scoring date and at each month start.
-- uses: transaction_view, training_snapshot, month_starts, customer_orders
WITH snapshots AS (
    SELECT 'training' AS purpose, s FROM training_snapshot
    UNION ALL SELECT 'scoring', TIMESTAMP '2025-08-25 00:00:00'
    UNION ALL SELECT 'monthly', s FROM month_starts
), totals AS (
    SELECT purpose, s, customer_unique_id,
           date_sub('day', max(order_purchase_timestamp), s) AS recency,
           count(DISTINCT order_id) AS frequency,
           coalesce(sum(payment_value::DECIMAL(28, 6)), 0)::DOUBLE AS monetary,
           avg(payment_value::DECIMAL(28, 6)) AS avg_order_value,
           count(order_item_id) AS total_items_purchased,
           count(DISTINCT product_id) AS num_unique_products,
           avg(freight_value::DECIMAL(28, 6)) AS avg_freight_value,
           date_sub('day', min(order_purchase_timestamp), s) AS time_since_first_purchase_days,
           frequency / (nullif(time_since_first_purchase_days, 0) / 30) AS order_velocity_per_month,
           0::DOUBLE AS avg_review_score,
           coalesce(mode(customer_state ORDER BY customer_state), 'unknown') AS customer_state,
           coalesce(mode(product_category_name ORDER BY product_category_name), 'unknown')
               AS most_frequent_product_category,
           coalesce(mode(payment_type ORDER BY payment_type), 'unknown') AS payment_type_mode,
           max(order_purchase_timestamp) AS last_purchase,
           min(order_purchase_timestamp) AS first_purchase
    FROM transaction_view
    JOIN snapshots ON order_purchase_timestamp >= s - INTERVAL 180 DAY AND order_purchase_timestamp < s
    WHERE customer_unique_id IS NOT NULL
    GROUP BY purpose, s, customer_unique_id
)
SELECT *, (NOT EXISTS (
    SELECT 1 FROM customer_orders o
    WHERE o.customer_unique_id = totals.customer_unique_id AND o.ts BETWEEN s AND s + INTERVAL 90 DAY
))::INT AS is_churn
FROM totals
