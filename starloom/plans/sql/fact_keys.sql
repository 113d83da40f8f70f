SELECT row_number() OVER (ORDER BY payment_date NULLS LAST, payment_id NULLS LAST)
        + (SELECT coalesce(max(payment_id), 0) FROM wh_fact_payments) AS fact_id,
    payment_date, payment_id AS source_id
FROM payments
