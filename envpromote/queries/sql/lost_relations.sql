SELECT
    c.env, c.table_name AS child_table, column_name AS child_column,
    ref_table AS parent_table, ref_column AS parent_column, on_delete
FROM public_columns c JOIN public_tables p ON p.env = c.env AND p.table_name = c.ref_table
WHERE c.table_name IN (FROM narrow) AND p.table_name NOT IN (FROM narrow)
