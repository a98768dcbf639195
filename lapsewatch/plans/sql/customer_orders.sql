SELECT order_id, order_purchase_timestamp AS ts, customer_unique_id, customer_city, customer_state
FROM shop_orders JOIN shop_customers USING (customer_id)
WHERE customer_unique_id IS NOT NULL
