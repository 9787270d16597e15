WITH RECURSIVE descent AS (
    SELECT env, id, if(parent_id IS NULL, 'rooted', 'broken') AS chain, id AS top_id, 0 AS depth
    FROM articles a
    WHERE NOT EXISTS (FROM articles p WHERE p.env = a.env AND p.id = a.parent_id)
    UNION ALL
    SELECT a.env, a.id, chain, top_id, depth + 1
    FROM articles a JOIN descent d ON d.env = a.env AND d.id = a.parent_id
)
SELECT env, id, coalesce(chain, 'cyclic') AS chain, top_id, depth
FROM articles LEFT JOIN descent USING (env, id)
