SELECT file_id, count(*) AS use_count, f.id IS NOT NULL AS in_source, filename_download, filesize
FROM file_uses u LEFT JOIN cms_files f ON f.env = 'dev' AND f.id = u.file_id
WHERE u.env = 'dev' AND file_id NOT IN (SELECT id FROM cms_files WHERE env = 'prod')
GROUP BY ALL
