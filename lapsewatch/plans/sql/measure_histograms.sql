-- uses: measure_values
WITH ranges AS (
    SELECT measure, min(value) - if(min(value) = max(value), 0.5, 0) AS lo,
           max(value) + if(min(value) = max(value), 0.5, 0) AS hi
    FROM measure_values GROUP BY measure
), counts AS (
    SELECT measure, least(floor((value - lo) * 50 / (hi - lo)), 49)::INT AS bin, count(*) AS n
    FROM measure_values JOIN ranges USING (measure) GROUP BY ALL
)
SELECT measure, bin, lo + bin * (hi - lo) / 50 AS lower_edge, lo + (bin + 1) * (hi - lo) / 50 AS upper_edge,
       coalesce(n, 0) AS n
FROM (SELECT *, unnest(range(50))::INT AS bin FROM ranges) LEFT JOIN counts USING (measure, bin)
