WITH plan AS (
    SELECT
        *,
        CASE WHEN table_name IN (FROM narrow) THEN 'preserved'
            WHEN in_dev AND in_prod THEN 'replaced'
            WHEN in_dev THEN 'created' ELSE 'dropped' END AS action,
        CASE WHEN table_name IN (FROM narrow) THEN 'prod' WHEN in_dev THEN 'dev' END AS origin
    FROM dev_and_prod
    WHERE in_prod OR in_dev AND table_name NOT IN (FROM narrow)
)
SELECT
    table_name,
    action,
    prod_rows AS rows_before,
    CASE origin WHEN 'prod' THEN prod_rows WHEN 'dev' THEN dev_rows ELSE 0 END AS rows_after,
    CASE WHEN table_name = 'articles_translations' THEN (
        SELECT count(*)
        FROM images i JOIN cms_files f ON f.id = i.file_id
        WHERE i.env = (SELECT origin FROM plan WHERE table_name = 'articles_translations')
            AND f.env = (SELECT origin FROM plan WHERE table_name = 'cms_files')
    ) END AS working_refs
FROM plan
