WITH keyed AS (
    SELECT *, CASE WHEN table_name = 'articles_translations'
        THEN (content ->> 'articles_id') || '/' || (content ->> 'languages_code') END AS pair
    FROM listed_rows
    WHERE env IN ('dev', 'prod')
),
clashing AS (
    SELECT table_name, env FROM keyed
    QUALIFY count(*) OVER (PARTITION BY table_name, row_id) > 1
        OR count(pair) OVER (PARTITION BY table_name, pair) > 1
),
counted AS (
    SELECT *, (SELECT count(*) FROM clashing WHERE env = 'dev' AND table_name = t.table_name) AS n
    FROM dev_and_prod t
    WHERE in_dev AND table_name NOT IN (FROM wide)
)
SELECT
    table_name, if(n = 0, 'loaded', 'kept') AS status, dev_rows AS incoming_rows, n AS conflicts,
    prod_rows AS rows_before, prod_rows + if(n = 0, dev_rows, 0) AS rows_after
FROM counted
