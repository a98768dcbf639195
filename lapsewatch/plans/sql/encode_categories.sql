-- uses: category_values, training_table
WITH fitted AS (
    SELECT feature, category, avg(is_churn) AS rate,
           (row_number() OVER (PARTITION BY feature ORDER BY category) - 1)::INT AS label_code
    FROM category_values WHERE side = 'training' GROUP BY feature, category
)
SELECT customer_unique_id, feature, category, label_code,
       coalesce(rate, (SELECT avg(is_churn) FROM training_table)) AS target_mean
FROM category_values LEFT JOIN fitted USING (feature, category)
WHERE side = 'current'
