SELECT date_trunc('month', order_purchase_timestamp)::DATE AS month, count(*) AS n_orders
FROM shop_orders
WHERE order_purchase_timestamp IS NOT NULL
GROUP BY ALL
