-- uses: customer_orders
SELECT customer_unique_id, count(*) AS n_orders FROM customer_orders GROUP BY ALL
