SELECT
    a.id, slug, status, r.as_integer AS reading_time, p.as_date AS publish_on,
    NULL::VARCHAR AS subtitle, legacy_code,
    (r.value IS NOT NULL AND r.as_integer IS NULL)::INTEGER
    + (p.value IS NOT NULL AND p.as_date IS NULL)::INTEGER AS rejected
FROM articles a
JOIN typed_values r ON r.env = a.env AND r.row_id = a.id::VARCHAR AND r.column_name = 'reading_time'
JOIN typed_values p ON p.env = a.env AND p.row_id = a.id::VARCHAR AND p.column_name = 'publish_on'
WHERE a.env = 'prod'
