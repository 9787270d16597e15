WITH answers AS (
    SELECT
        *,
        CASE WHEN diff_status = 204 THEN 'identical' WHEN diff_status <> 200 THEN 'failed'
            WHEN has_diff THEN 'changes' ELSE 'invalid' END AS outcome,
        CASE outcome WHEN 'identical' THEN [0, 0, 0] WHEN 'changes' THEN [
            coalesce(json_array_length(diff_json -> entity), 0)::INTEGER
            FOR entity IN ['collections', 'fields', 'relations']
        ] END AS counts
    FROM answered_runs
    WHERE diff_status IS NOT NULL
)
SELECT
    run_id, outcome,
    counts[1] AS collection_count, counts[2] AS field_count, counts[3] AS relation_count,
    has_diff AS apply_needed
FROM answers
