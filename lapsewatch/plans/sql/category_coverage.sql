SELECT count(*) AS n_items, count(DISTINCT product_category_name) AS n_categories,
       count(*) FILTER (product_category_name IS NULL) AS items_without_category,
       100 * items_without_category / nullif(n_items, 0) AS without_category_pct
FROM order_items LEFT JOIN products USING (product_id)
