WITH cases AS (
    SELECT *, if(
        (policy, table_name) IN (SELECT (policy, table_name) FROM protected_tables), 'prod', 'dev'
    ) AS origin
    FROM (VALUES ('wide'), ('narrow'), ('none')) p(policy),
        (VALUES ('cms_files'), ('cms_users'), ('cms_settings')) t(table_name)
),
counted AS (
    SELECT
        policy, c.table_name,
        count(*) FILTER (env = 'prod') AS rows_before,
        count(*) FILTER (env = origin) AS rows_after,
        count(DISTINCT content::VARCHAR) - rows_after AS removed,
        count(DISTINCT content::VARCHAR) - rows_before AS added
    FROM cases c LEFT JOIN all_rows r ON r.table_name = c.table_name AND env IN ('prod', origin)
    GROUP BY policy, c.table_name
)
SELECT *, removed = 0 AND added = 0 AS preserved FROM counted
