-- uses: numerical_features, numeric_values, numeric_psi_bins, categorical_psi_terms
WITH measured AS (
    SELECT feature, 'numerical' AS type,
           (SELECT sum(term) FROM numeric_psi_bins b WHERE b.feature = f.feature) AS psi,
           avg(value) FILTER (side = 'training') AS reference_mean, avg(value) FILTER (side = 'current') AS new_mean,
           stddev_samp(value) FILTER (side = 'training') AS reference_std,
           stddev_samp(value) FILTER (side = 'current') AS new_std
    FROM numerical_features f LEFT JOIN numeric_values USING (feature)
    GROUP BY f.feature
    UNION ALL BY NAME
    SELECT feature, 'categorical' AS type, sum(term) AS psi,
           coalesce(list(category ORDER BY category) FILTER (presence = 'new'), []) AS new_categories,
           coalesce(list(category ORDER BY category) FILTER (presence = 'missing'), []) AS missing_categories
    FROM (VALUES ('customer_state'), ('most_frequent_product_category'), ('payment_type_mode')) f(feature)
    LEFT JOIN categorical_psi_terms USING (feature)
    GROUP BY feature
)
SELECT feature, type, psi, coalesce(psi >= 0.25, false) AS drift_detected,
       CASE WHEN psi >= 0.25 THEN 'drift' WHEN psi >= 0.1 THEN 'moderate' ELSE 'stable' END AS status,
       reference_mean, new_mean, reference_std, new_std, new_categories, missing_categories,
       coalesce(bool_or(psi >= 0.25) OVER (), false) AS retrain_advised
FROM measured
