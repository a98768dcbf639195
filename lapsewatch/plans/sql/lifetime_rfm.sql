-- uses: customer_orders, training_snapshot
SELECT customer_unique_id, date_sub('day', max(ts), s) AS recency, count(DISTINCT order_id) AS frequency,
       coalesce(sum(price + freight_value) FILTER (isfinite(price) AND isfinite(freight_value)), 0) AS monetary
FROM customer_orders JOIN training_snapshot ON ts <= s LEFT JOIN order_items USING (order_id)
GROUP BY customer_unique_id, s
