WITH RECURSIVE sizes AS (SELECT env, count(*) AS tables FROM public_tables GROUP BY env),
walks AS (
    SELECT env, table_name, table_name AS member, 0 AS distance
    FROM public_tables
    WHERE table_name NOT IN (FROM wide)
    UNION
    SELECT w.env, w.table_name, c.table_name, distance + 1
    FROM walks w
    JOIN sizes USING (env)
    JOIN public_columns c ON c.env = w.env AND c.ref_table = member AND c.table_name <> member
    WHERE distance < tables
),
nearest AS (SELECT env, table_name, member, min(distance) AS distance FROM walks GROUP BY ALL)
SELECT
    env, table_name,
    (count(*) - 1)::INTEGER AS reached,
    count(*) FILTER (member IN (FROM wide))::INTEGER AS protected_reached,
    bool_or(member = 'cms_users' AND distance > 0) AS reaches_users,
    max(distance) AS max_distance
FROM nearest
GROUP BY env, table_name
