-- uses: orders_per_customer
SELECT n_orders, count(*) AS n_customers, count(*) / sum(count(*)) OVER () AS share,
       row_number() OVER (ORDER BY n_orders)::INT AS rank
FROM orders_per_customer
GROUP BY n_orders
