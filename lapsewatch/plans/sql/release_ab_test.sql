-- uses: prediction_outcomes
WITH served AS (
    SELECT DISTINCT model_version, logged_at::DATE AS day FROM prediction_outcomes
), shared AS (
    SELECT a.model_version AS version_a, b.model_version AS version_b, day,
           count(*) OVER (PARTITION BY a.model_version, b.model_version) AS n_days
    FROM served a JOIN served b USING (day)
    WHERE a.model_version < b.model_version
), kept AS (
    SELECT version_a, version_b, n_days, model_version = version_a AS on_a, (is_churn = predicted_churn)::INT AS correct,
           is_churn * predicted_churn AS hit, is_churn + predicted_churn AS marks,
           predicted_churn * (60 * is_churn - 10) AS profit
    FROM shared JOIN prediction_outcomes ON day = logged_at::DATE AND model_version IN (version_a, version_b)
    QUALIFY row_number() OVER (PARTITION BY version_a, version_b, customer_unique_id ORDER BY logged_at, log_id) = 1
)
SELECT version_a, version_b, n_days, count(*) FILTER (on_a) AS n_a, count(*) FILTER (NOT on_a) AS n_b,
       avg(correct) FILTER (on_a) AS accuracy_a, avg(correct) FILTER (NOT on_a) AS accuracy_b,
       2 * sum(hit) FILTER (on_a) / greatest(sum(marks) FILTER (on_a), 1) AS f1_a,
       2 * sum(hit) FILTER (NOT on_a) / greatest(sum(marks) FILTER (NOT on_a), 1) AS f1_b,
       10000 * avg(profit) FILTER (on_a) AS profit_per_10k_a, 10000 * avg(profit) FILTER (NOT on_a) AS profit_per_10k_b,
       (accuracy_b - accuracy_a)
           / sqrt(nullif(avg(correct) * (1 - avg(correct)), 0) * (1 / nullif(n_a, 0) + 1 / nullif(n_b, 0))) AS z,
       CASE WHEN z > 1.96 THEN version_b WHEN z < -1.96 THEN version_a END AS winner
FROM kept
GROUP BY version_a, version_b, n_days
