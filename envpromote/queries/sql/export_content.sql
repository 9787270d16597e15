SELECT 'with_structure' AS variant, table_name, dev_rows AS row_count, (
    SELECT string_agg(column_name || ' ' || data_type, ', ' ORDER BY ordinal_position, column_name)
    FROM public_columns c
    WHERE c.env = 'dev' AND c.table_name = t.table_name
) AS structure
FROM dev_and_prod t
WHERE in_dev AND table_name NOT IN (FROM narrow)
UNION ALL
SELECT 'data_only', table_name, dev_rows, NULL
FROM dev_and_prod
WHERE in_dev AND table_name NOT IN (FROM wide)
