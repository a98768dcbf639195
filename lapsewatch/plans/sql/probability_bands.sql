-- uses: latest_scores
SELECT band, count(log_id) AS n_customers, count(log_id) / nullif((SELECT count(*) FROM latest_scores), 0) AS share
FROM (VALUES ('0-20%', 0, 0.2), ('20-40%', 0.2, 0.4), ('40-60%', 0.4, 0.6), ('60-80%', 0.6, 0.8), ('80-100%', 0.8, 2))
    bands(band, low, high)
LEFT JOIN latest_scores ON churn_probability >= low AND churn_probability < high
GROUP BY band
