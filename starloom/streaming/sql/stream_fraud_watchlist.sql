WITH cases AS (
    SELECT token_customer, min(arrived_at) AS known_at FROM chargebacks
    WHERE is_fraud = '1' AND token_customer IS NOT NULL AND chargebacks_id IS NOT NULL
    GROUP BY token_customer, chargebacks_id
)
SELECT token_customer, count(*) AS case_count, min(known_at) AS first_case_at,
    list(known_at ORDER BY known_at)[2] AS listed_at
FROM cases GROUP BY token_customer HAVING case_count >= 2
