WITH flags AS (
    SELECT 'shop_orders' AS table_name, COLUMNS(*) IS NULL FROM shop_orders
    UNION ALL BY NAME SELECT 'shop_customers' AS table_name, COLUMNS(*) IS NULL FROM shop_customers
    UNION ALL BY NAME SELECT 'products' AS table_name, COLUMNS(*) IS NULL FROM products
    UNION ALL BY NAME SELECT 'order_items' AS table_name, COLUMNS(*) IS NULL FROM (
        SELECT * REPLACE (nullif(price, 'NaN') AS price, nullif(freight_value, 'NaN') AS freight_value) FROM order_items
    )
    UNION ALL BY NAME SELECT 'order_payments' AS table_name, COLUMNS(*) IS NULL FROM (
        SELECT * REPLACE (nullif(payment_value, 'NaN') AS payment_value) FROM order_payments
    )
), counts AS (
    SELECT table_name, column_name, count(*) AS n_rows, count(*) FILTER (missing) AS n_missing
    FROM (UNPIVOT flags ON COLUMNS(* EXCLUDE (table_name)) INTO NAME column_name VALUE missing)
    GROUP BY table_name, column_name
)
SELECT *, 100 * n_missing / n_rows AS missing_pct,
       row_number() OVER (PARTITION BY table_name ORDER BY n_missing DESC, column_name)::INT AS rank
FROM counts
WHERE n_missing > 0
