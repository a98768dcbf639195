SELECT unnest(names) AS feature, unnest(range(len(names)))::INT AS slot
FROM (SELECT ['recency', 'frequency', 'monetary', 'avg_order_value', 'total_items_purchased', 'num_unique_products',
              'avg_freight_value', 'time_since_first_purchase_days', 'order_velocity_per_month',
              'avg_review_score'] AS names)
