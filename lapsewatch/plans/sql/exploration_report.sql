-- uses: time_range, repeat_share, category_coverage
SELECT time_range.*, n_customers,
       (SELECT count(DISTINCT customer_state) FROM shop_orders JOIN shop_customers USING (customer_id)) AS n_states,
       n_orders / nullif(n_customers, 0) AS orders_per_customer,
       repeat_share.* EXCLUDE (n_customers), category_coverage.*
FROM time_range POSITIONAL JOIN repeat_share POSITIONAL JOIN category_coverage
