-- uses: lifetime_rfm, purchase_gaps, purchase_pace, product_mix, geo_diversity, payment_profile
SELECT * EXCLUDE (n_orders, expensive_items, cheap_items),
       recency * frequency AS recency_x_frequency,
       recency * monetary AS recency_x_monetary,
       frequency * monetary AS frequency_x_monetary
FROM lifetime_rfm
JOIN purchase_gaps USING (customer_unique_id)
JOIN purchase_pace USING (customer_unique_id)
JOIN product_mix USING (customer_unique_id)
JOIN geo_diversity USING (customer_unique_id)
JOIN payment_profile USING (customer_unique_id)
