WITH ranked AS (
    SELECT *, min(id) OVER (PARTITION BY dimension, member) AS lowest_id FROM stored_members
)
SELECT dimension, member, count(DISTINCT id) AS id_count, lowest_id,
    count(fact_id) AS fact_references, count(fact_id) FILTER (id > lowest_id) AS surplus_references
FROM ranked LEFT JOIN stored_keys USING (dimension, id)
GROUP BY dimension, member, lowest_id HAVING id_count > 1
