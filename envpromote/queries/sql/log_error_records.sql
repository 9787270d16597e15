SELECT
    e.run_id, e.line_no, e.message,
    regexp_extract_all(e.message, 'constraint "([^"]*)"', 1)[1] AS constraint_name,
    trim(substr(d.line, 8), ' ') AS detail,
    regexp_extract_all(detail, '(?s)^Key \((.*?)\)=\((.*)\) already exists\.$', 1)[1] AS key_column,
    regexp_extract_all(detail, '(?s)^Key \((.*?)\)=\((.*)\) already exists\.$', 2)[1] AS key_value
FROM log_lines e
LEFT JOIN log_lines d
    ON d.run_id = e.run_id AND d.line_no = e.line_no + 1 AND starts_with(d.line, 'DETAIL:')
WHERE e.is_error
