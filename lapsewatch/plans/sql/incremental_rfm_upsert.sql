-- uses: customer_orders
SELECT customer_unique_id, min(ts) AS first_purchase, max(ts) AS last_purchase,
       date_sub('day', max(ts), (SELECT max(order_purchase_timestamp) FROM shop_orders)) AS recency,
       count(DISTINCT order_id) AS frequency,
       coalesce(sum(price + freight_value) FILTER (isfinite(price) AND isfinite(freight_value)), 0) AS monetary
FROM (SELECT DISTINCT * FROM customer_orders WHERE ts IS NOT NULL)
LEFT JOIN (SELECT DISTINCT * FROM order_items) USING (order_id)
GROUP BY customer_unique_id
