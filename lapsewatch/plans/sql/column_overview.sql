-- uses: transaction_view
WITH cells AS (
    UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM transaction_view) ON COLUMNS(*) INTO NAME column_name VALUE cell
)
SELECT column_name, data_type, (SELECT count(*) FROM transaction_view) AS n_rows, count(cell) AS n_filled,
       count(DISTINCT CASE WHEN data_type = 'double' AND cell = '-0.0' THEN '0.0' ELSE cell END) AS n_distinct
FROM (VALUES
    ('order_id', 'string'), ('order_purchase_timestamp', 'timestamp_ntz'), ('customer_id', 'string'),
    ('customer_unique_id', 'string'), ('customer_state', 'string'), ('product_id', 'string'),
    ('product_category_name', 'string'), ('order_item_id', 'int'), ('price', 'double'), ('freight_value', 'double'),
    ('payment_type', 'string'), ('payment_value', 'double')
) declared(column_name, data_type)
LEFT JOIN cells USING (column_name)
GROUP BY column_name, data_type
