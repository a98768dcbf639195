-- uses: snapshot_features
SELECT * EXCLUDE (purpose, s, is_churn), frequency AS total_orders, monetary AS total_monetary, is_churn
FROM snapshot_features
WHERE purpose = 'training'
