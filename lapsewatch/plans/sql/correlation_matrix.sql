-- uses: numerical_features, numeric_values
WITH pairs AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b, count(*) AS n,
           CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value) THEN corr(a.value, b.value) END
               AS correlation
    FROM numeric_values a JOIN numeric_values b USING (side, customer_unique_id)
    WHERE side = 'training'
    GROUP BY a.feature, b.feature
)
SELECT feature_a, feature_b, coalesce(n, 0) AS n, correlation
FROM (SELECT feature AS feature_a, unnest(list(feature) OVER ()) AS feature_b FROM numerical_features)
LEFT JOIN pairs USING (feature_a, feature_b)
