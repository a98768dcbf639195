SELECT o.order_id, order_purchase_timestamp, o.customer_id, customer_unique_id, customer_state,
       i.product_id, product_category_name, order_item_id,
       CASE WHEN isfinite(price) THEN price END AS price,
       CASE WHEN isfinite(freight_value) THEN freight_value END AS freight_value,
       payment_type,
       CASE WHEN isfinite(payment_value) THEN payment_value END AS payment_value
FROM shop_orders o
LEFT JOIN shop_customers c ON c.customer_id = o.customer_id
LEFT JOIN order_items i ON i.order_id = o.order_id
LEFT JOIN products d ON d.product_id = i.product_id
LEFT JOIN order_payments p ON p.order_id = o.order_id
