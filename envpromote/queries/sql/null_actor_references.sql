SELECT
    table_name, row_id::BIGINT AS id, has_actor AS changed,
    NULL::VARCHAR AS user_created, NULL::VARCHAR AS user_updated,
    content ->> 'reviewer' AS reviewer, (content ->> 'date_updated')::TIMESTAMP AS date_updated
FROM all_rows
WHERE env = 'prod' AND NOT starts_with(table_name, 'cms_') AND table_name NOT IN (FROM scrub)
