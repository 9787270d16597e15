WITH entries AS (
    SELECT DISTINCT
        run_id, fields[4] || ' ' || fields[5] AS kind, fields[6] AS table_schema,
        array_to_string(fields[7:-2], ' ') AS name
    FROM (SELECT run_id, regexp_extract_all(line, '[^ \t]+') AS fields FROM archive_toc)
    WHERE len(fields) >= 8 AND NOT starts_with(fields[1], ';')
),
gaps AS (
    SELECT run_id, max(line_no) - count(DISTINCT line_no) FILTER (line IS NOT NULL) AS lost_lines
    FROM archive_toc
    GROUP BY run_id
)
SELECT
    d.run_id, d.table_schema, d.name AS table_name, s.name IS NULL AS sequence_missing, lost_lines
FROM entries d
JOIN gaps g ON g.run_id = d.run_id
LEFT JOIN entries s ON s.kind = 'SEQUENCE SET' AND s.run_id = d.run_id
    AND s.table_schema = d.table_schema AND s.name = d.name || '_id_seq'
WHERE d.kind = 'TABLE DATA'
