WITH RECURSIVE keys AS (
    SELECT env, table_name AS child, column_name, ref_table AS parent
    FROM public_columns SEMI JOIN stored_columns USING (table_name, column_name)
    WHERE ref_table <> table_name
),
holding AS (
    SELECT k.env, k.child, k.parent, count(DISTINCT v.row_id) FILTER (p.row_id IS NOT NULL) AS n
    FROM keys k
    LEFT JOIN all_values v ON (v.env, v.table_name, v.column_name) = (k.env, k.child, k.column_name)
    LEFT JOIN listed_rows p ON p.env = k.env AND p.table_name = k.parent AND p.row_id = v.value
    GROUP BY ALL
),
steps AS MATERIALIZED (
    SELECT
        p.*, s.table_name,
        row_number() OVER (PARTITION BY source_env, target_env ORDER BY s.table_name) AS step,
        (target_env, s.table_name) IN (SELECT (env, table_name) FROM public_tables) AS present,
        (SELECT list(h) FROM holding h WHERE env = target_env AND parent = s.table_name) AS holders,
        (SELECT count(*) FROM all_rows WHERE env = target_env AND table_name = s.table_name) AS n
    FROM pairs p JOIN public_tables s ON s.env = p.source_env
    WHERE s.table_name IN (FROM row_tables) AND s.table_name NOT IN (FROM wide)
),
walk AS (
    SELECT *, 0::BIGINT AS step, 0::BIGINT AS blocking_rows, []::VARCHAR[] AS emptied FROM pairs
    UNION ALL
    SELECT
        source_env, target_env, s.step,
        coalesce(list_sum([h.n FOR h IN holders IF NOT list_has(emptied, h.child)]), 0) AS held,
        if(held = 0, list_append(emptied, table_name), emptied)
    FROM walk w JOIN steps s USING (source_env, target_env)
    WHERE s.step = w.step + 1
)
SELECT
    source_env, target_env, table_name,
    CASE WHEN NOT present THEN 'absent' WHEN holders IS NULL THEN 'truncate'
        WHEN blocking_rows = 0 THEN 'delete' ELSE 'blocked' END AS outcome,
    blocking_rows,
    if(outcome = 'blocked', n, 0) AS rows_left
FROM steps JOIN walk USING (source_env, target_env, step)
