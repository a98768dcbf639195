-- uses: order_history
SELECT customer_unique_id,
       coalesce(bool_or(payment_type = 'credit_card'), false)::INT AS uses_credit_card,
       coalesce(bool_or(payment_type = 'boleto'), false)::INT AS uses_boleto,
       coalesce(bool_or(payment_type = 'debit_card'), false)::INT AS uses_debit_card,
       coalesce(bool_or(payment_type = 'voucher'), false)::INT AS uses_voucher,
       coalesce(bool_or(payment_type NOT IN ('credit_card', 'boleto', 'debit_card', 'voucher')), false)::INT
           AS uses_other,
       avg(payment_installments) AS avg_installments
FROM order_history LEFT JOIN (SELECT DISTINCT * FROM order_payments) USING (order_id)
GROUP BY customer_unique_id
