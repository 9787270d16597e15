SELECT
    env, languages_code,
    count(*) AS total,
    count(*) - count(articles_image) AS null_refs,
    count(articles_image) - count(file_id) AS malformed,
    count(file_id) FILTER (NOT found) AS dangling,
    count(*) FILTER (found) AS working,
    count(DISTINCT file_id) FILTER (NOT found) AS missing_files
FROM images
GROUP BY env, languages_code
