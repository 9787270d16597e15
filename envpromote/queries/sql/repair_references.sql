WITH RECURSIVE links AS MATERIALIZED (
    SELECT DISTINCT
        v.*, c.ref_table, coalesce(d.on_delete, c.on_delete) AS rule, p.row_id IS NOT NULL AS present
    FROM all_values v
    JOIN public_columns c USING (env, table_name, column_name)
    LEFT JOIN delete_rules d USING (env, table_name, column_name)
    LEFT JOIN all_rows p ON p.env = v.env AND p.table_name = c.ref_table AND p.row_id = v.value
    WHERE v.value IS NOT NULL AND c.ref_table IN (FROM row_tables)
),
deleted AS (
    SELECT env, table_name, row_id FROM links WHERE rule = 'CASCADE' AND NOT present
    UNION
    SELECT l.env, l.table_name, l.row_id
    FROM links l
    JOIN deleted d ON d.env = l.env AND d.table_name = l.ref_table AND d.row_id = l.value
    WHERE rule = 'CASCADE'
),
actions AS (
    SELECT
        l.env, l.table_name, l.row_id, column_name, value AS missing_id,
        CASE WHEN own.env IS NOT NULL THEN 'deleted' WHEN rule = 'SET NULL' THEN 'nulled'
            ELSE 'blocked' END AS action,
        present AS parent_deleted
    FROM links l
    LEFT JOIN deleted own USING (env, table_name, row_id)
    LEFT JOIN deleted p ON p.env = l.env AND p.table_name = l.ref_table AND p.row_id = l.value
    WHERE NOT present OR p.env IS NOT NULL
)
SELECT *, bool_and(action <> 'blocked') OVER (PARTITION BY env) AS env_ready FROM actions
