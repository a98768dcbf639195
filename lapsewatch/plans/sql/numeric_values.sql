-- uses: feature_sides
SELECT side, customer_unique_id, feature, value::DOUBLE AS value
FROM feature_sides UNPIVOT (value FOR feature IN (
    recency, frequency, monetary, avg_order_value, total_items_purchased, num_unique_products, avg_freight_value,
    time_since_first_purchase_days, order_velocity_per_month, avg_review_score
))
