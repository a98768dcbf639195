-- uses: order_history
WITH bought AS (
    SELECT customer_unique_id, product_category_name, CASE WHEN isfinite(price) THEN price END AS price
    FROM order_history
    LEFT JOIN (SELECT DISTINCT * FROM order_items) USING (order_id)
    LEFT JOIN products USING (product_id)
)
SELECT customer_unique_id, count(DISTINCT product_category_name) AS n_categories, avg(price) AS avg_price,
       count(*) FILTER (price > middle) AS expensive_items, count(*) FILTER (price <= middle) AS cheap_items,
       expensive_items / nullif(cheap_items, 0) AS expensive_ratio
FROM (SELECT *, median(price) OVER () AS middle FROM bought)
GROUP BY customer_unique_id
