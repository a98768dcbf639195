SELECT 'shop_orders' AS table_name, count(*) AS n_rows, 5 AS n_columns FROM shop_orders
UNION ALL SELECT 'shop_customers', count(*), 5 FROM shop_customers
UNION ALL SELECT 'order_items', count(*), 7 FROM order_items
UNION ALL SELECT 'products', count(*), 4 FROM products
UNION ALL SELECT 'order_payments', count(*), 5 FROM order_payments
