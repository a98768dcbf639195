-- uses: numeric_values
WITH fitted AS (
    SELECT feature, min(value) AS low, coalesce(nullif(max(value) - min(value), 0), 1) AS width
    FROM numeric_values WHERE side = 'imputed' GROUP BY feature
), scaled AS (
    SELECT customer_unique_id, feature, (value - low) / width AS value
    FROM numeric_values LEFT JOIN fitted USING (feature) WHERE side = 'current'
)
SELECT * FROM scaled PIVOT (max(value) FOR feature IN (
    'recency', 'frequency', 'monetary', 'avg_order_value', 'total_items_purchased', 'num_unique_products',
    'avg_freight_value', 'time_since_first_purchase_days', 'order_velocity_per_month', 'avg_review_score'
))
