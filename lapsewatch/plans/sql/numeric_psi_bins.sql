-- uses: numeric_bins, numeric_values
SELECT feature, bin, lower_edge, upper_edge, reference_share,
       coalesce(nullif(count(*) FILTER (v >= lower_edge AND (v < upper_edge OR is_last AND v = upper_edge)), 0)
                / count(*), 0.0001) AS new_share,
       (new_share - reference_share) * ln(new_share / reference_share) AS term
FROM numeric_bins JOIN (SELECT feature, round(value, 6) AS v FROM numeric_values WHERE side = 'current') USING (feature)
GROUP BY feature, bin, lower_edge, upper_edge, reference_share
