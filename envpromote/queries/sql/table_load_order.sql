WITH RECURSIVE keys AS (
    SELECT DISTINCT c.env, c.table_name AS child, ref_table AS parent
    FROM public_columns c JOIN public_tables p ON p.env = c.env AND p.table_name = c.ref_table
),
reach AS (
    SELECT env, table_name AS origin, table_name AS reached FROM public_tables
    UNION
    SELECT r.env, origin, parent FROM reach r JOIN keys k ON k.env = r.env AND child = reached
),
members AS (
    SELECT a.env, a.origin AS table_name, min(a.reached) AS group_name, count(*) > 1 AS in_cycle
    FROM reach a JOIN reach b ON b.env = a.env AND b.origin = a.reached AND b.reached = a.origin
    GROUP BY ALL
),
group_keys AS (
    SELECT k.env, c.group_name AS child, p.group_name AS parent
    FROM keys k
    JOIN members c ON c.env = k.env AND c.table_name = k.child
    JOIN members p ON p.env = k.env AND p.table_name = k.parent
    WHERE c.group_name <> p.group_name
),
chains AS (
    SELECT env, group_name, 0 AS wave FROM members
    UNION
    SELECT c.env, child, wave + 1
    FROM chains c JOIN group_keys k ON k.env = c.env AND parent = group_name
)
SELECT env, table_name, group_name, in_cycle, max(wave) AS wave
FROM members JOIN chains USING (env, group_name)
GROUP BY ALL
