-- uses: customer_orders, training_snapshot
SELECT DISTINCT * FROM customer_orders JOIN training_snapshot ON ts <= s
