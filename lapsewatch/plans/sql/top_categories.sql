SELECT product_category_name, count(*) AS n_items,
       row_number() OVER (ORDER BY count(*) DESC, product_category_name)::INT AS rank
FROM order_items JOIN products USING (product_id)
WHERE product_category_name IS NOT NULL
GROUP BY product_category_name
QUALIFY rank <= 15
