-- uses: snapshot_features
SELECT s::DATE AS snapshot_date, * EXCLUDE (purpose, s, last_purchase, first_purchase)
FROM snapshot_features
WHERE purpose = 'monthly'
