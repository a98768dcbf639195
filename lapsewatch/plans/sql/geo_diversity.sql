-- uses: order_history
SELECT customer_unique_id, count(DISTINCT customer_city) AS n_cities, count(DISTINCT customer_state) AS n_states
FROM order_history
GROUP BY ALL
