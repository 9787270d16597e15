WITH edits AS (
    SELECT 'articles' AS table_name, env, id, user_updated, date_updated FROM articles
    UNION ALL
    SELECT 'articles_translations', env, id, user_updated, date_updated FROM articles_translations
)
SELECT
    p.table_name, p.user_updated AS editor, u.email,
    count(*) - count(d.id) AS deleted_rows, count(d.id) AS overwritten_rows,
    max(p.date_updated) AS last_edit
FROM edits p
LEFT JOIN edits d ON d.env = 'dev' AND d.table_name = p.table_name AND d.id = p.id
LEFT JOIN cms_users u ON u.env = 'prod' AND u.id = p.user_updated
WHERE p.env = 'prod' AND (d.id IS NULL OR coalesce(d.date_updated, '-infinity') < p.date_updated)
GROUP BY ALL
