-- uses: training_table
SELECT customer_unique_id, is_churn FROM training_table
