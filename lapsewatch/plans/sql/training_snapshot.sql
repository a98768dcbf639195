SELECT max(order_purchase_timestamp) - INTERVAL 90 DAY AS s FROM shop_orders
