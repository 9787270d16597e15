WITH compared AS (
    SELECT run_id, target_env FROM snapshots WHERE has_fields AND target_env IN (FROM envs)
),
today AS (
    SELECT run_id, table_name AS collection, column_name AS field, data_type, is_nullable
    FROM compared JOIN public_columns ON env = target_env
)
SELECT
    run_id, collection, field,
    CASE WHEN t.run_id IS NULL THEN 'new' WHEN s.run_id IS NULL THEN 'deleted'
        ELSE 'edited' END AS change,
    s.data_type AS source_type, t.data_type AS target_type
FROM (FROM snapshot_definitions SEMI JOIN compared USING (run_id)) s
FULL JOIN today t USING (run_id, collection, field)
WHERE collection NOT IN (FROM wide) AND (
    s.data_type = t.data_type
    AND t.is_nullable = CASE s.is_nullable WHEN true THEN 'YES' WHEN false THEN 'NO' END
) IS NOT TRUE
