-- uses: transaction_view, training_snapshot
SELECT t.*
FROM transaction_view t
JOIN training_snapshot ON order_purchase_timestamp BETWEEN s AND s + INTERVAL 90 DAY
