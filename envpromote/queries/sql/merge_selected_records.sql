WITH chosen AS (FROM articles WHERE env = 'dev' AND status = 'published'),
prod AS (FROM articles WHERE env = 'prod')
SELECT
    id, 'kept' AS action, slug, status, parent_id, subtitle, legacy_code,
    user_created, user_updated, date_updated
FROM prod ANTI JOIN chosen USING (id)
UNION ALL
SELECT
    d.id, if(p.id IS NULL, 'inserted', 'replaced'), d.slug, d.status, d.parent_id, d.subtitle,
    p.legacy_code, NULL, NULL, d.date_updated
FROM chosen d LEFT JOIN prod p ON p.id = d.id
