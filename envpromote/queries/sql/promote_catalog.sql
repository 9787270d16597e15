WITH requests AS (
    SELECT target_env, run_id, source_env
    FROM promotion_runs SEMI JOIN pairs USING (source_env, target_env)
    WHERE run_mode IN ('schema', 'full')
    QUALIFY row_number() OVER (PARTITION BY target_env ORDER BY started_at DESC, run_id DESC) = 1
),
sides AS (
    SELECT *, if(s.env IS NULL, t, s) AS winner
    FROM (
        SELECT DISTINCT r.*, c.table_name, c.column_name, c AS s
        FROM requests r JOIN public_columns c ON c.env = r.source_env
    ) FULL JOIN (
        SELECT DISTINCT r.*, c.table_name, c.column_name, c AS t
        FROM requests r JOIN public_columns c ON c.env = r.target_env
    ) USING (target_env, run_id, source_env, table_name, column_name)
)
SELECT
    target_env, table_name, column_name, run_id,
    CASE WHEN t.env IS NULL THEN 'added' WHEN s.env IS NULL THEN 'kept'
        WHEN [s.data_type, s.is_nullable, s.column_default, s.is_primary::VARCHAR, s.ref_table,
            s.ref_column, s.on_delete] IS DISTINCT FROM
            [t.data_type, t.is_nullable, t.column_default, t.is_primary::VARCHAR, t.ref_table,
            t.ref_column, t.on_delete] THEN 'edited'
        ELSE 'same' END AS change,
    coalesce(
        t.ordinal_position,
        coalesce(max(t.ordinal_position) OVER (PARTITION BY target_env, table_name), 0)
        + row_number() OVER (
            PARTITION BY target_env, table_name, t.env ORDER BY s.ordinal_position, column_name
        )
    )::INTEGER AS ordinal_position,
    winner.data_type AS data_type, winner.is_nullable AS is_nullable,
    winner.column_default AS column_default, winner.is_primary AS is_primary,
    winner.ref_table AS ref_table, winner.ref_column AS ref_column, winner.on_delete AS on_delete
FROM sides
