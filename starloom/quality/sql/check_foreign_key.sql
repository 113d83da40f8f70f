SELECT fact_name, fact_id, column_name, id AS missing_key
FROM stored_keys ANTI JOIN stored_members USING (dimension, id)
WHERE id IS NOT NULL
