SELECT
    id,
    'INSERT INTO public.articles_translations (id, articles_id, languages_code, title, body, '
    || 'articles_image, user_updated, date_updated) VALUES ('
    || id || ', ' || coalesce(articles_id::VARCHAR, 'NULL') || ', '
    || array_to_string([
        coalesce('''' || replace(text, '''', '''''') || '''', 'NULL')
        FOR text IN [
            languages_code, title, body, articles_image, user_updated,
            strftime(date_updated, '%Y-%m-%d %H:%M:%S.%f')
        ]
    ], ', ')
    || ');' AS statement,
    strlen(statement) AS statement_bytes
FROM articles_translations
WHERE env = 'dev'
