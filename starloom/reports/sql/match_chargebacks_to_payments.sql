WITH c AS (
    SELECT *, row_number() OVER (PARTITION BY token_customer, amount, currency_code, payment_date
        ORDER BY chargebacks_id) AS place
    FROM disputed
),
candidates AS (
    SELECT chargebacks_id, count(p.payment_id) AS candidate_count,
        list(p.payment_id ORDER BY p.payment_id)[place] AS payment_id
    FROM c LEFT JOIN paid p USING (token_customer, amount, currency_code, payment_date)
    GROUP BY chargebacks_id, place
)
SELECT chargebacks_id, payment_id, candidate_count,
    CASE WHEN payment_id IS NOT NULL THEN 'matched' WHEN candidate_count = 0 THEN 'no_candidate'
        ELSE 'surplus' END AS status
FROM candidates
