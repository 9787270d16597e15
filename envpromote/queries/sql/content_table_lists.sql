WITH policies AS (SELECT policy, list(table_name) AS names FROM protected_tables GROUP BY policy)
SELECT
    e.env, policy, count(table_name) AS table_count,
    string_agg('public.' || table_name, ' ' ORDER BY table_name) AS table_list
FROM envs e
CROSS JOIN policies
LEFT JOIN public_tables t ON t.env = e.env AND NOT list_contains(names, table_name)
GROUP BY ALL
