-- uses: logged_features
SELECT log_id,
       coalesce(f.recency, avg(f.recency) OVER (), 0) AS recency,
       coalesce(f.frequency, avg(f.frequency) OVER (), 0) AS frequency,
       coalesce(f.monetary, avg(f.monetary) OVER (), 0) AS monetary,
       coalesce(f.order_velocity_per_month, avg(f.order_velocity_per_month) OVER (), 0) AS order_velocity_per_month,
       coalesce(f.customer_state, (SELECT mode(customer_state ORDER BY customer_state) FROM logged_features),
                'unknown') AS customer_state,
       coalesce(f.payment_type_mode, (SELECT mode(payment_type_mode ORDER BY payment_type_mode) FROM logged_features),
                'unknown') AS payment_type_mode,
       (f.recency IS NULL)::INT AS recency_missing,
       (f.frequency IS NULL)::INT AS frequency_missing,
       (f.monetary IS NULL)::INT AS monetary_missing,
       (f.order_velocity_per_month IS NULL)::INT AS order_velocity_per_month_missing,
       (f.customer_state IS NULL)::INT AS customer_state_missing,
       (f.payment_type_mode IS NULL)::INT AS payment_type_mode_missing
FROM logged_features f
