SELECT logged_at::DATE AS day, count(*) AS n_entries, count(error_message) AS n_errors,
       n_errors / n_entries AS error_rate,
       count(*) FILTER (churn_probability BETWEEN 0 AND 1) AS n_predictions,
       avg(churn_probability) FILTER (churn_probability BETWEEN 0 AND 1) AS avg_churn_probability,
       quantile_cont(inference_time_ms, 0.5) AS p50_ms, quantile_cont(inference_time_ms, 0.95) AS p95_ms,
       quantile_cont(inference_time_ms, 0.99) AS p99_ms
FROM (SELECT DISTINCT ON (log_id) * FROM serving_log)
GROUP BY day
