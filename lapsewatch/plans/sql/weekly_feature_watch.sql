-- uses: logged_features, numeric_bins, numeric_values
WITH logged AS (
    SELECT week, feature, value, round(value, 6) AS v
    FROM logged_features UNPIVOT INCLUDE NULLS (value FOR feature IN (recency, frequency, monetary))
), shares AS (
    SELECT week, feature, reference_share,
           coalesce(nullif(count(*) FILTER (v >= lower_edge AND (v < upper_edge OR is_last AND v = upper_edge)), 0)
                    / count(*), 0.0001) AS new_share
    FROM logged JOIN numeric_bins USING (feature)
    GROUP BY week, feature, bin, reference_share
), stability AS (
    SELECT week, feature, sum((new_share - reference_share) * ln(new_share / reference_share)) AS psi
    FROM shares GROUP BY ALL
), trained AS (
    SELECT feature, avg(value) AS centre, stddev_samp(value) AS deviation
    FROM numeric_values WHERE side = 'training' GROUP BY ALL
), weekly AS (
    SELECT week, feature, count(*) AS n, avg(value) AS mean, median(value) AS median, stddev_samp(value) AS std
    FROM logged WHERE value IS NOT NULL GROUP BY ALL
)
SELECT weekly.*, psi, coalesce(psi >= 0.25, false) AS drift_detected,
       coalesce(abs(mean - centre) > 2 * deviation, false) AS mean_alert
FROM weekly LEFT JOIN stability USING (week, feature) LEFT JOIN trained USING (feature)
