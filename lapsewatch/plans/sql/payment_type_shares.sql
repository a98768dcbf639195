SELECT payment_type, count(*) AS n_payments, count(*) / sum(count(*)) OVER () AS share
FROM order_payments
WHERE payment_type IS NOT NULL
GROUP BY payment_type
