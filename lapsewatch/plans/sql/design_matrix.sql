-- uses: numerical_features, numeric_values, category_values
WITH fitted AS (
    SELECT feature, avg(value) AS mean, CASE WHEN min(value) < max(value) THEN stddev_pop(value) ELSE 1 END AS deviation
    FROM numeric_values WHERE side = 'imputed' GROUP BY feature
), slots AS (
    SELECT feature, category, (9 + row_number() OVER (ORDER BY feature, category))::INT AS slot
    FROM (SELECT DISTINCT feature, category FROM category_values WHERE side = 'imputed')
)
SELECT customer_unique_id, slot, feature, NULL::VARCHAR AS category, (value - mean) / deviation AS value
FROM numeric_values JOIN fitted USING (feature) JOIN numerical_features USING (feature)
WHERE side = 'current'
UNION ALL
SELECT customer_unique_id, slot, feature, category, 1
FROM category_values JOIN slots USING (feature, category)
WHERE side = 'current'
