WITH names AS (
    SELECT run_id, table_name, bool_or(schema_name = 'public') AS in_public
    FROM listing_entries
    GROUP BY ALL
)
SELECT
    run_id, target_env, count(n.table_name)::INTEGER AS listed, count(t.env)::INTEGER AS present,
    string_agg(n.table_name, ',' ORDER BY n.table_name) FILTER (t.env IS NULL) AS missing_tables,
    string_agg(n.table_name, ',' ORDER BY n.table_name) FILTER (
        t.env IS NOT NULL AND (n.table_name IN (FROM wide) OR NOT in_public)
    ) AS endangered_tables
FROM promotion_runs
SEMI JOIN archive_toc USING (run_id)
LEFT JOIN names n USING (run_id)
LEFT JOIN public_tables t ON t.env = target_env AND t.table_name = n.table_name
GROUP BY run_id, target_env
