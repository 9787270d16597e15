WITH columns AS (
    SELECT
        table_name, column_name, is_text,
        CASE WHEN p.env IS NULL THEN 'added' WHEN d.env IS NULL THEN 'kept'
            WHEN d.data_type <> p.data_type THEN 'retyped' ELSE 'same' END AS change,
        coalesce(d.data_type, p.data_type) AS data_type
    FROM (FROM public_columns WHERE env = 'dev') d
    FULL JOIN (FROM public_columns WHERE env = 'prod') p USING (table_name, column_name)
    JOIN stored_columns USING (table_name, column_name)
),
counted AS (
    SELECT
        table_name, column_name, change, data_type,
        count(value) FILTER (change <> 'added') AS filled,
        count(value) FILTER (
            change = 'retyped' AND is_text AND (
                data_type = 'integer' AND as_integer IS NULL
                OR data_type = 'date' AND as_date IS NULL
            )
        ) AS rejected
    FROM columns LEFT JOIN (FROM typed_values WHERE env = 'prod') USING (table_name, column_name)
    GROUP BY ALL
)
SELECT
    table_name, column_name, change, data_type,
    prod_rows AS row_count, filled - rejected AS non_null, rejected
FROM counted JOIN dev_and_prod USING (table_name)
