-- The decile bins of each numerical training feature, with the share of training values in each.
-- uses: numeric_values
WITH deciles AS (
    SELECT feature, unnest(quantile_cont(value, [0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1])) AS edge
    FROM numeric_values WHERE side = 'training' GROUP BY feature
), bins AS (
    SELECT feature, (row_number() OVER w - 1)::INT AS bin, edge AS lower_edge, lead(edge) OVER w AS upper_edge,
           lead(edge, 2) OVER w IS NULL AS is_last
    FROM (SELECT DISTINCT feature, round(edge, 6) AS edge FROM deciles)
    WINDOW w AS (PARTITION BY feature ORDER BY edge)
    QUALIFY upper_edge IS NOT NULL
)
SELECT feature, bin, lower_edge, upper_edge, is_last,
       coalesce(nullif(count(*) FILTER (v >= lower_edge AND (v < upper_edge OR is_last AND v = upper_edge)), 0)
                / count(*), 0.0001) AS reference_share
FROM bins JOIN (SELECT feature, round(value, 6) AS v FROM numeric_values WHERE side = 'training') USING (feature)
GROUP BY feature, bin, lower_edge, upper_edge, is_last
