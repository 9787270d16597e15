WITH changed AS (
    SELECT p.*, t.env, t.table_name, t.column_name, is_text, s.data_type AS new_type
    FROM pairs p
    JOIN public_columns t ON t.env = p.target_env
    JOIN stored_columns USING (table_name, column_name)
    LEFT JOIN public_columns s
        ON s.env = p.source_env AND s.table_name = t.table_name AND s.column_name = t.column_name
    WHERE s.data_type IS DISTINCT FROM t.data_type
)
SELECT
    source_env, target_env, table_name, column_name,
    if(new_type IS NULL, 'dropped', 'retyped') AS change,
    count(value) AS non_null,
    count(value) FILTER (
        new_type IS NULL
        OR is_text AND new_type = 'integer' AND as_integer IS NULL
        OR is_text AND new_type = 'date' AND as_date IS NULL
    ) AS lost
FROM changed LEFT JOIN typed_values USING (env, table_name, column_name)
GROUP BY ALL
