SELECT log_id, date_trunc('week', logged_at)::DATE AS week,
       CASE WHEN isfinite(features.recency) THEN features.recency END AS recency,
       CASE WHEN isfinite(features.frequency) THEN features.frequency END AS frequency,
       CASE WHEN isfinite(features.monetary) THEN features.monetary END AS monetary,
       CASE WHEN isfinite(features.order_velocity_per_month) THEN features.order_velocity_per_month END
           AS order_velocity_per_month,
       features.customer_state AS customer_state, features.payment_type_mode AS payment_type_mode
FROM (SELECT DISTINCT ON (log_id) * FROM serving_log)
