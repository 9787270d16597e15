SELECT
    c.articles_id, if(d.id IS NULL, 'orphaned', 'id_reused') AS problem, count(*) AS comment_count,
    p.slug AS prod_slug, d.slug AS dev_slug
FROM reader_comments c
JOIN articles p ON p.env = 'prod' AND p.id = c.articles_id
LEFT JOIN articles d ON d.env = 'dev' AND d.id = c.articles_id
WHERE c.env = 'prod' AND (d.id IS NULL OR d.date_created <> p.date_created)
GROUP BY ALL
