SELECT env, table_name, row_count, min(env) OVER (PARTITION BY table_name, whole) AS same_as
FROM (
    SELECT env, table_name, count(*) AS row_count, string_agg(content ORDER BY row_id) AS whole
    FROM all_rows
    GROUP BY ALL
)
