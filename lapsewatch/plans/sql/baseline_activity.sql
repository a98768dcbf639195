-- uses: customer_orders, training_snapshot
WITH past AS (
    SELECT customer_unique_id, max(ts) AS last_purchase, count(DISTINCT order_id) AS total_orders,
           coalesce(sum(price) FILTER (isfinite(price)), 0) AS monetary
    FROM customer_orders
    JOIN training_snapshot ON ts >= s - INTERVAL 180 DAY AND ts < s
    LEFT JOIN order_items USING (order_id)
    GROUP BY ALL
), later AS (
    SELECT customer_unique_id, count(DISTINCT order_id) AS n
    FROM customer_orders JOIN training_snapshot ON ts BETWEEN s AND s + INTERVAL 90 DAY
    GROUP BY ALL
)
SELECT past.*, coalesce(n, 0) AS future_orders, (n IS NULL)::INT AS is_churn
FROM past LEFT JOIN later USING (customer_unique_id)
