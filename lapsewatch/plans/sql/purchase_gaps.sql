-- uses: order_history
WITH gaps AS (
    SELECT customer_unique_id,
           epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY customer_unique_id ORDER BY ts)) AS microseconds
    FROM order_history
)
SELECT customer_unique_id, count(*) AS n_orders, avg(microseconds) / 86400e6 AS avg_gap_days FROM gaps GROUP BY ALL
