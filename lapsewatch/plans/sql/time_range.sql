SELECT count(*) AS n_orders, min(order_purchase_timestamp) AS first_order, max(order_purchase_timestamp) AS last_order,
       date_sub('day', first_order, last_order) AS span_days
FROM shop_orders
