-- uses: classification_metrics
WITH drops AS (
    SELECT model_version, metric, baseline::DOUBLE AS baseline, "current", baseline - "current" AS "drop",
           CASE WHEN "drop" > 0.1 THEN 'high' WHEN "drop" > 0.05 THEN 'medium' END AS severity
    FROM (SELECT model_version, unnest(['accuracy', 'precision', 'recall', 'f1', 'roc_auc']) AS metric,
                 unnest([accuracy, "precision", recall, f1, roc_auc]) AS "current",
                 unnest([0.873, 0.845, 0.792, 0.817, NULL]) AS baseline
          FROM classification_metrics)
)
SELECT *, count(severity) OVER (PARTITION BY model_version) = 0 AS performance_ok FROM drops
