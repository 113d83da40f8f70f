WITH neighbours AS (
    SELECT feed, source_id::HUGEINT AS id,
        lead(source_id::HUGEINT) OVER (PARTITION BY feed ORDER BY source_id) AS next_id
    FROM staged WHERE source_id IS NOT NULL
)
SELECT feed, (id + 1)::BIGINT AS gap_start, (next_id - 1)::BIGINT AS gap_end,
    try_cast(next_id - id - 1 AS BIGINT) AS missing_ids
FROM neighbours WHERE next_id > id + 1
