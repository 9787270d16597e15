SELECT
    env,
    count(*) FILTER (found) AS working,
    if(count(articles_image) = count(file_id), working, 0) AS strict_working
FROM images
GROUP BY env
