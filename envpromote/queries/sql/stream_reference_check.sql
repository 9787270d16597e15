SELECT env, id, if(file_id IS NULL, 'malformed', 'dangling') AS problem, articles_image, file_id
FROM images
WHERE articles_image IS NOT NULL AND NOT found
