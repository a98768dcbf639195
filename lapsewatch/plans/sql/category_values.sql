-- uses: feature_sides
SELECT side, customer_unique_id, is_churn, feature, category
FROM feature_sides UNPIVOT (category FOR feature IN (customer_state, most_frequent_product_category, payment_type_mode))
