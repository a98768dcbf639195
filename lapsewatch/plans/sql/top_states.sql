SELECT customer_state, count(*) AS n_orders, row_number() OVER (ORDER BY count(*) DESC, customer_state)::INT AS rank
FROM shop_orders JOIN shop_customers USING (customer_id)
WHERE customer_state IS NOT NULL
GROUP BY customer_state
QUALIFY rank <= 10
