WITH bounds AS (
    SELECT min(order_purchase_timestamp) + INTERVAL 180 DAY AS earliest,
           max(order_purchase_timestamp) - INTERVAL 90 DAY AS latest
    FROM shop_orders
), months AS (
    SELECT earliest, unnest(generate_series(date_trunc('month', earliest)::TIMESTAMP, latest, INTERVAL 1 MONTH)) AS s
    FROM bounds
)
SELECT s FROM months WHERE s >= earliest
