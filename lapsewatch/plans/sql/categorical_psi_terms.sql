-- uses: category_values
WITH counts AS (
    SELECT feature, category, count(*) FILTER (side = 'training') AS earlier,
           count(*) FILTER (side = 'current') AS later
    FROM category_values GROUP BY feature, category
), shares AS (
    SELECT feature, category,
           CASE WHEN earlier = 0 THEN 'new' WHEN later = 0 THEN 'missing' ELSE 'both' END AS presence,
           coalesce(nullif(earlier, 0) / sum(earlier) OVER (PARTITION BY feature), 0.0001) AS reference_share,
           coalesce(nullif(later, 0) / sum(later) OVER (PARTITION BY feature), 0.0001) AS new_share
    FROM counts
)
SELECT *, (new_share - reference_share) * ln(new_share / reference_share) AS term FROM shares
