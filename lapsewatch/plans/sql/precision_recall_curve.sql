-- uses: score_thresholds
SELECT model_version, true_positives + false_positives AS n_flagged, threshold, true_positives,
       true_positives / n_flagged AS "precision", coalesce(true_positives / nullif(churned, 0), 0) AS recall
FROM score_thresholds
