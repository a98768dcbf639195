-- uses: transaction_view
WITH dormant AS (
    SELECT customer_unique_id, max(order_purchase_timestamp) AS last_purchase
    FROM transaction_view
    WHERE customer_unique_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
    GROUP BY ALL ORDER BY last_purchase, customer_unique_id LIMIT 1
)
SELECT * FROM transaction_view JOIN dormant USING (customer_unique_id)
