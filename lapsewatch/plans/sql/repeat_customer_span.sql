-- uses: customer_orders
SELECT customer_unique_id, count(*) AS n_orders, min(ts) AS first_order, max(ts) AS last_order,
       date_sub('day', min(ts), max(ts)) AS days_between
FROM customer_orders
WHERE ts IS NOT NULL
GROUP BY customer_unique_id
HAVING count(*) > 1
