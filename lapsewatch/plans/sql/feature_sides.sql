-- uses: training_table, impute_medians, features_as_of
SELECT 'training' AS side, * FROM training_table
UNION ALL BY NAME SELECT 'imputed' AS side, * FROM impute_medians
UNION ALL BY NAME SELECT 'current' AS side, * FROM features_as_of
