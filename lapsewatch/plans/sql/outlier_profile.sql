-- uses: describe_measures, measure_values
WITH fences AS (
    SELECT measure, n, p25 AS q1, p75 AS q3, round(p25 - 1.5 * (p75 - p25), 6) AS lower_fence,
           round(p75 + 1.5 * (p75 - p25), 6) AS upper_fence
    FROM describe_measures WHERE measure <> 'days_between'
)
SELECT fences.*, count(*) FILTER (value < lower_fence) AS n_below, count(*) FILTER (value > upper_fence) AS n_above
FROM fences LEFT JOIN measure_values USING (measure)
GROUP BY ALL
