SELECT
    table_name,
    action,
    prod_rows AS rows_before,
    if(action = 'loaded', dev_rows, prod_rows) AS rows_after,
    if(action = 'loaded', dev_only_ids, 0) AS ids_added,
    if(action = 'loaded', prod_only_ids, 0) AS ids_removed,
    CASE WHEN table_name IN (FROM scrub) THEN 0 WHEN action = 'loaded' THEN dev_actors
        ELSE prod_actors END AS actors_cleared,
    CASE WHEN rows_after = 0 AND table_name = 'cms_users' THEN 'CRITICAL'
        WHEN rows_after = 0 AND table_name = 'cms_settings' THEN 'WARNING' ELSE 'OK' END AS severity
FROM (
    SELECT *, CASE WHEN table_name IN (FROM wide) THEN 'protected' WHEN in_dev THEN 'loaded'
        ELSE 'untouched' END AS action
    FROM dev_and_prod
    WHERE in_dev OR in_prod
)
