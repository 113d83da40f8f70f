WITH listed AS (
    SELECT code, code_id AS id,
        MAP {'currency': 'divisa_dim', 'gateway': 'gateway_dim', 'method': 'metodopago_dim'}[kind]
            AS dimension
    FROM known_codes
)
SELECT dimension, code, id AS code_id, member AS stored_member,
    CASE WHEN kind IS NULL THEN 'absent' WHEN member = code THEN 'ok' ELSE 'conflict' END AS status,
    if(kind IS NULL, NULL, count(fact_id)) AS fact_references
FROM listed
LEFT JOIN stored_members USING (dimension, id)
LEFT JOIN stored_keys USING (dimension, id)
GROUP BY dimension, code, id, member, kind
