WITH names AS (
    SELECT
        table_name, table_name IN (FROM narrow) AS in_narrow, table_name IN (FROM wide) AS in_wide,
        table_name IN (FROM scrub) AS in_scrub
    FROM (SELECT table_name FROM protected_tables UNION SELECT table_name FROM public_tables)
)
SELECT
    *,
    in_narrow = in_wide AND in_wide = in_scrub AS agrees,
    (SELECT count(*) FROM public_tables t WHERE t.table_name = names.table_name) AS env_count,
    left(table_name, 4) = 'cms_' AND NOT (in_narrow OR in_wide OR in_scrub) AS unlisted_system
FROM names
