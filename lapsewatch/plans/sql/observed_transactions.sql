-- uses: transaction_view, training_snapshot
SELECT t.*
FROM transaction_view t
JOIN training_snapshot ON order_purchase_timestamp >= s - INTERVAL 180 DAY AND order_purchase_timestamp < s
