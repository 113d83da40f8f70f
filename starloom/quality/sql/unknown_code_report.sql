WITH codes AS (
    SELECT feed, arrived_at, unnest(['currency', 'gateway', 'method']) AS kind,
        unnest([currency_code, gateway_code, payment_method]) AS code
    FROM staged
)
SELECT feed, kind, code, count(*) AS row_count,
    min(arrived_at)::DATE AS first_seen, max(arrived_at)::DATE AS last_seen
FROM codes ANTI JOIN known_codes USING (kind, code)
WHERE code IS NOT NULL GROUP BY feed, kind, code
