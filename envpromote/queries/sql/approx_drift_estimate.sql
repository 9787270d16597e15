-- The true counts, against which the estimates are held.
WITH compared AS (
    SELECT env, table_name, json_merge_patch(
        content,
        '{"user_created": null, "user_updated": null, "subtitle": null, "legacy_code": null}'
    )::VARCHAR AS content
    FROM all_rows
),
sides AS (
    SELECT *, unnest([source_env, target_env]) AS env
    FROM pairs, (VALUES ('articles'), ('articles_translations'), ('cms_files')) t(table_name)
)
SELECT
    source_env, target_env, table_name,
    count(content) FILTER (env = source_env) AS source_rows,
    count(content) FILTER (env = target_env) AS target_rows,
    count(DISTINCT content) AS distinct_rows
FROM sides LEFT JOIN compared USING (env, table_name)
GROUP BY ALL
