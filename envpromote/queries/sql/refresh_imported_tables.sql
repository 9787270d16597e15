SELECT
    table_name, row_id, env AS origin,
    (content ->> 'articles_id')::BIGINT AS articles_id,
    content ->> 'user_updated' AS user_updated,
    (content ->> 'date_updated')::TIMESTAMP AS date_updated
FROM listed_rows JOIN dev_and_prod USING (table_name)
WHERE env = if(in_prod AND table_name NOT IN (FROM wide), 'prod', 'dev')
