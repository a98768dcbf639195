-- uses: snapshot_features
SELECT * EXCLUDE (purpose, s, last_purchase, first_purchase, is_churn) REPLACE (
    coalesce(avg_order_value, median(avg_order_value) OVER (), 0) AS avg_order_value,
    coalesce(avg_freight_value, median(avg_freight_value) OVER (), 0) AS avg_freight_value,
    coalesce(order_velocity_per_month, median(order_velocity_per_month) OVER (), 0) AS order_velocity_per_month
)
FROM snapshot_features
WHERE purpose = 'scoring'
