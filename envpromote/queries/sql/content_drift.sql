WITH compared AS (
    FROM all_values
    WHERE table_name IN ('articles', 'articles_translations', 'cms_files')
        AND column_name NOT IN ('user_created', 'user_updated', 'subtitle', 'legacy_code')
)
SELECT
    table_name, row_id,
    CASE WHEN count(p.env) = 0 THEN 'new' WHEN count(d.env) = 0 THEN 'deleted'
        ELSE 'edited' END AS change,
    CASE WHEN change = 'edited'
        THEN string_agg(column_name, ',' ORDER BY column_name)
    END AS changed_columns
FROM (FROM compared WHERE env = 'dev') d
FULL JOIN (FROM compared WHERE env = 'prod') p USING (table_name, row_id, column_name)
WHERE d.value IS DISTINCT FROM p.value
GROUP BY table_name, row_id
