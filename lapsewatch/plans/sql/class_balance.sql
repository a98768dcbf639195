-- uses: baseline_activity
SELECT is_churn, count(*) AS n_customers, count(*) / sum(count(*)) OVER () AS share
FROM baseline_activity
GROUP BY is_churn
