-- uses: repeat_customer_span, orders_per_customer
SELECT * FROM (
    SELECT 'payment_value' AS measure, payment_value AS value FROM order_payments
    UNION ALL SELECT 'price', price FROM order_items
    UNION ALL SELECT 'freight_value', freight_value FROM order_items
    UNION ALL SELECT 'days_between', days_between FROM repeat_customer_span
    UNION ALL SELECT 'orders_per_customer', n_orders FROM orders_per_customer
)
WHERE isfinite(value)
