-- uses: score_thresholds
WITH points AS (
    (SELECT model_version, false_positives, true_positives, threshold, churned, retained
     FROM score_thresholds
     WINDOW w AS (PARTITION BY model_version ORDER BY threshold DESC)
     QUALIFY row_number() OVER w = 1 OR lead(step) OVER w IS DISTINCT FROM step)
    UNION ALL SELECT DISTINCT model_version, 0, 0, NULL, churned, retained FROM score_thresholds
)
SELECT model_version, false_positives, true_positives, threshold,
       false_positives / nullif(retained, 0) AS fpr, true_positives / nullif(churned, 0) AS tpr
FROM points
