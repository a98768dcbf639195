-- uses: order_history
SELECT customer_unique_id,
       count(*) FILTER (ts >= s - INTERVAL 7 DAY) AS orders_7d,
       count(*) FILTER (ts >= s - INTERVAL 30 DAY) AS orders_30d,
       count(*) FILTER (ts >= s - INTERVAL 90 DAY) AS orders_90d,
       date_sub('day', min(ts), s) AS days_since_first_purchase,
       count(*) / nullif(days_since_first_purchase, 0) AS orders_per_day
FROM order_history
GROUP BY customer_unique_id, s
