-- uses: score_thresholds
SELECT model_version, threshold, true_positives, false_positives, 10 * (true_positives + false_positives) AS cost,
       60 * true_positives AS value_saved, value_saved - cost AS profit
FROM (SELECT model_version, threshold, true_positives, false_positives FROM score_thresholds
      UNION SELECT model_version, NULL, 0, 0 FROM score_thresholds)
QUALIFY row_number() OVER (PARTITION BY model_version ORDER BY profit DESC, threshold DESC NULLS FIRST) = 1
