WITH content AS (
    SELECT * FROM (
        SELECT env, 'articles' AS table_name, id, parent_id AS ref FROM articles
        UNION ALL SELECT env, 'articles_translations', id, articles_id FROM articles_translations
        UNION ALL SELECT env, 'article_blocks', id, articles_id FROM article_blocks
        UNION ALL SELECT env, 'reader_comments', id, articles_id FROM reader_comments
    )
    WHERE env IN ('dev', 'prod')
),
reused AS (
    SELECT id FROM articles d JOIN articles p USING (id)
    WHERE d.env = 'dev' AND p.env = 'prod' AND d.date_created <> p.date_created
),
tops AS (
    SELECT table_name, max(id) AS top
    FROM (SELECT table_name, id FROM content UNION ALL SELECT 'articles', ref FROM content)
    GROUP BY table_name
),
moves AS (
    SELECT table_name, id, top + row_number() OVER (PARTITION BY table_name ORDER BY id) AS new_id
    FROM content d JOIN content p USING (table_name, id) JOIN tops USING (table_name)
    WHERE d.env = 'dev' AND p.env = 'prod'
        AND if(table_name = 'articles', id, d.ref) IN (FROM reused)
)
SELECT
    c.table_name, c.id AS old_id, coalesce(own.new_id, c.id) AS new_id,
    c.ref AS old_ref, coalesce(parent.new_id, c.ref) AS new_ref
FROM content c
LEFT JOIN moves own ON own.table_name = c.table_name AND own.id = c.id
LEFT JOIN moves parent ON parent.table_name = 'articles' AND parent.id = c.ref
WHERE c.env = 'dev'
