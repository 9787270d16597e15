WITH RECURSIVE dev AS (FROM articles WHERE env = 'dev'),
roots AS (SELECT id, parent_id FROM dev WHERE status = 'approved'),
below AS (SELECT id FROM roots UNION SELECT a.id FROM dev a JOIN below b ON a.parent_id = b.id),
above AS (FROM roots UNION SELECT a.id, a.parent_id FROM dev a JOIN above b ON a.id = b.parent_id),
collected AS (FROM dev WHERE id IN (FROM below) OR id IN (SELECT id FROM above)),
blocks AS (FROM article_blocks WHERE env = 'dev' AND articles_id IN (FROM below))
SELECT
    'articles' AS table_name,
    id::VARCHAR AS row_id,
    CASE WHEN status = 'approved' THEN 'root' WHEN id IN (FROM below) THEN 'child'
        ELSE 'needed' END AS reason
FROM collected
UNION ALL
SELECT 'articles_translations', id::VARCHAR, 'child'
FROM articles_translations
WHERE env = 'dev' AND articles_id IN (FROM below)
UNION ALL
SELECT 'article_blocks', id::VARCHAR, 'child' FROM blocks
UNION ALL
SELECT 'cms_files', id, 'needed'
FROM cms_files
WHERE env = 'dev' AND id IN (SELECT hero_image FROM collected UNION SELECT file_id FROM blocks)
