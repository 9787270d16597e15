WITH people AS (
    SELECT env, id, nullif(
        translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ''
    ) AS address
    FROM cms_users
),
translated AS (
    SELECT row_id, column_name, value, coalesce(
        (SELECT id FROM people WHERE env = 'prod' AND id = value),
        (SELECT min(p.id) FROM people d JOIN people p USING (address)
            WHERE d.env = 'dev' AND p.env = 'prod' AND d.id = value)
    ) AS result
    FROM all_values
    WHERE env = 'dev' AND table_name = 'articles'
        AND column_name IN ('user_created', 'user_updated', 'reviewer')
)
SELECT
    row_id::BIGINT AS id,
    max(result) FILTER (column_name = 'user_created') AS user_created,
    max(result) FILTER (column_name = 'user_updated') AS user_updated,
    max(result) FILTER (column_name = 'reviewer') AS reviewer,
    count(*) FILTER (result <> value)::INTEGER AS remapped,
    (count(value) - count(result))::INTEGER AS cleared
FROM translated
GROUP BY row_id
