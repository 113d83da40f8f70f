SELECT dimension, id AS member_id, member AS code, false AS is_new
FROM stored_members WHERE kind <> 'date'
UNION ALL
SELECT MAP {'currency': 'divisa_dim', 'gateway': 'gateway_dim', 'method': 'metodopago_dim'}[kind],
    row_number() OVER (PARTITION BY kind ORDER BY code NULLS LAST)
        + (SELECT coalesce(max(id), 0) FROM stored_members s WHERE s.kind = unseen.kind),
    code, true
FROM (SELECT kind, code FROM batch_codes EXCEPT SELECT kind, member FROM stored_members) unseen
