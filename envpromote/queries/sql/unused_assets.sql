WITH still_used AS (
    SELECT file_id AS id FROM file_uses WHERE env = 'dev'
    UNION SELECT avatar FROM cms_users WHERE env = 'prod'
    UNION SELECT project_logo FROM cms_settings WHERE env = 'prod'
)
SELECT
    id AS file_id, filename_download, filesize,
    (SELECT count(*) FROM file_uses u WHERE u.env = 'prod' AND u.file_id = f.id) AS uses_before
FROM cms_files f ANTI JOIN still_used USING (id)
WHERE env = 'prod'
