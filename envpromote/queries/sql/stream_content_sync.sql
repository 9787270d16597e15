SELECT
    id, env AS origin, articles_id, languages_code, title, articles_image,
    if(env = 'prod', user_updated, NULL) AS user_updated, date_updated
FROM articles_translations
WHERE env IN ('dev', 'staging', 'prod')
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY date_updated DESC NULLS LAST, list_position(['dev', 'staging', 'prod'], env)
) = 1
