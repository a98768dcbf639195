-- uses: orders_per_customer
SELECT count(*) AS n_customers, count(*) FILTER (n_orders = 1) AS one_order_customers,
       count(*) FILTER (n_orders > 1) AS repeat_customers,
       100 * one_order_customers / nullif(n_customers, 0) AS one_order_pct,
       100 * repeat_customers / nullif(n_customers, 0) AS repeat_pct
FROM orders_per_customer
