-- Terms that the statements in this folder share. Those that a statement does not use cost nothing.
WITH
envs AS (SELECT DISTINCT env FROM db_columns),
public_columns AS (SELECT * FROM db_columns WHERE table_schema = 'public'),
public_tables AS (SELECT DISTINCT env, table_name FROM public_columns),
narrow AS (SELECT DISTINCT table_name FROM protected_tables WHERE policy = 'narrow'),
wide AS (SELECT DISTINCT table_name FROM protected_tables WHERE policy = 'wide'),
scrub AS (SELECT DISTINCT table_name FROM protected_tables WHERE policy = 'scrub'),
pairs AS (
    SELECT DISTINCT source_env, target_env
    FROM promotion_runs
    WHERE source_env <> target_env AND source_env IN (FROM envs) AND target_env IN (FROM envs)
),

-- The row tables, their stored columns, and their rows and values in one shape.
stored_columns AS (
    SELECT table_name, column_name, column_type = 'VARCHAR' AS is_text
    FROM (
        SELECT 'articles' AS table_name, * FROM (DESCRIBE articles)
        UNION ALL SELECT 'articles_translations', * FROM (DESCRIBE articles_translations)
        UNION ALL SELECT 'article_blocks', * FROM (DESCRIBE article_blocks)
        UNION ALL SELECT 'reader_comments', * FROM (DESCRIBE reader_comments)
        UNION ALL SELECT 'cms_files', * FROM (DESCRIBE cms_files)
        UNION ALL SELECT 'cms_users', * FROM (DESCRIBE cms_users)
        UNION ALL SELECT 'cms_settings', * FROM (DESCRIBE cms_settings)
    )
    WHERE column_name <> 'env'
),
row_tables AS (SELECT DISTINCT table_name FROM stored_columns),
all_rows AS (
    SELECT
        env, table_name, content ->> 'id' AS row_id,
        json_merge_patch(content, '{"env": null}') AS content,
        coalesce(content ->> 'user_created', content ->> 'user_updated') IS NOT NULL AS has_actor
    FROM (
        SELECT env, 'articles' AS table_name, to_json(t) AS content FROM articles t
        UNION ALL SELECT env, 'articles_translations', to_json(t) FROM articles_translations t
        UNION ALL SELECT env, 'article_blocks', to_json(t) FROM article_blocks t
        UNION ALL SELECT env, 'reader_comments', to_json(t) FROM reader_comments t
        UNION ALL SELECT env, 'cms_files', to_json(t) FROM cms_files t
        UNION ALL SELECT env, 'cms_users', to_json(t) FROM cms_users t
        UNION ALL SELECT env, 'cms_settings', to_json(t) FROM cms_settings t
    )
),
listed_rows AS (SELECT * FROM all_rows SEMI JOIN public_tables USING (env, table_name)),
all_values AS (
    SELECT env, table_name, row_id, column_name, content ->> column_name AS value
    FROM all_rows JOIN stored_columns USING (table_name)
),
typed_values AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(trim(value, ' '), '[+-]?[0-9]+')
            THEN try_cast(trim(value, ' ') AS INTEGER) END AS as_integer,
        CASE WHEN regexp_full_match(trim(value, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            AND trim(value, ' ') >= '0001' THEN try_cast(trim(value, ' ') AS DATE) END AS as_date
    FROM all_values
),
dev_and_prod AS (
    SELECT
        table_name,
        ('dev', table_name) IN (SELECT (env, table_name) FROM public_tables) AS in_dev,
        ('prod', table_name) IN (SELECT (env, table_name) FROM public_tables) AS in_prod,
        count(*) FILTER (env = 'dev') AS dev_rows,
        count(*) FILTER (env = 'prod') AS prod_rows,
        count(*) FILTER (env = 'dev' AND has_actor) AS dev_actors,
        count(*) FILTER (env = 'prod' AND has_actor) AS prod_actors,
        count(DISTINCT row_id) - prod_rows AS dev_only_ids,
        count(DISTINCT row_id) - dev_rows AS prod_only_ids
    FROM row_tables LEFT JOIN (FROM listed_rows WHERE env IN ('dev', 'prod')) USING (table_name)
    GROUP BY table_name
),

-- References to files.
images AS (
    SELECT t.*, f.id IS NOT NULL AS found
    FROM (
        SELECT *, CASE WHEN regexp_full_match(
            articles_image,
            '([0-9a-fA-F]{4}-?){7}[0-9a-fA-F]{4}|\{([0-9a-fA-F]{4}-?){7}[0-9a-fA-F]{4}\}'
        ) THEN try_cast(translate(articles_image, '{}-', '') AS UUID)::VARCHAR END AS file_id
        FROM articles_translations
    ) t
    LEFT JOIN cms_files f ON f.env = t.env AND f.id = t.file_id
),
file_uses AS (
    SELECT * FROM (
        SELECT env, file_id FROM images
        UNION ALL SELECT env, hero_image FROM articles
        UNION ALL SELECT env, file_id FROM article_blocks
    )
    WHERE file_id IS NOT NULL
),

-- Each pair's unprotected columns, with the source's as s and the target's as t.
paired_columns AS (
    SELECT *
    FROM (
        SELECT p.*, c.table_name, c.column_name, c AS s
        FROM pairs p JOIN public_columns c ON c.env = p.source_env
    ) FULL JOIN (
        SELECT p.*, c.table_name, c.column_name, c AS t
        FROM pairs p JOIN public_columns c ON c.env = p.target_env
    ) USING (source_env, target_env, table_name, column_name)
    WHERE table_name NOT IN (FROM wide)
),

-- The answers that the runs got.
answered_runs AS (
    SELECT
        *,
        coalesce(
            snapshot_status = 200
            AND regexp_matches(split_part(snapshot_body, chr(10), 1), '^\{|version:'),
            false
        ) AS accepted,
        CASE WHEN json_valid(snapshot_body) THEN snapshot_body::JSON END AS snapshot_json,
        CASE WHEN json_valid(diff_body) THEN diff_body::JSON -> '$.data.diff' END AS diff_json,
        (diff_status = 200 AND diff_json::VARCHAR NOT IN ('null', 'false')) IS TRUE AS has_diff
    FROM promotion_runs
),
snapshots AS (
    SELECT
        *,
        coalesce((snapshot_json -> '$.data')::VARCHAR NOT IN ('null', 'false'), false) AS wrapped,
        CASE WHEN wrapped THEN snapshot_json -> '$.data' ELSE snapshot_json END AS document,
        coalesce(json_type(document, '$.fields') = 'ARRAY', false) AS has_fields
    FROM answered_runs
    WHERE snapshot_status = 200
),
snapshot_elements AS (
    SELECT
        run_id, field_no::INTEGER AS field_no,
        element ->> '$.collection' AS collection,
        element ->> '$.field' AS field,
        element ->> '$.schema.data_type' AS data_type,
        try_cast(element ->> '$.schema.is_nullable' AS BOOLEAN) AS is_nullable,
        (element ->> '$.schema') IS NOT NULL AS has_schema
    FROM (
        SELECT run_id, unnest(elements) AS element, generate_subscripts(elements, 1) AS field_no
        FROM (SELECT run_id, json_extract(document, '$.fields[*]') AS elements FROM snapshots)
    )
),
snapshot_definitions AS (
    SELECT * FROM snapshot_elements
    WHERE collection IS NOT NULL AND field IS NOT NULL AND has_schema
    QUALIFY field_no = max(field_no) OVER (PARTITION BY run_id, collection, field)
),

-- Listings and logs.
listing_entries AS (
    SELECT run_id, fields[6] AS schema_name, fields[7] AS table_name
    FROM (
        SELECT run_id, regexp_split_to_array(trim(line, ' ' || chr(9)), '[ \t]+') AS fields
        FROM archive_toc
        WHERE contains(line, 'TABLE DATA')
    )
    WHERE len(fields) >= 7
),
log_lines AS (
    SELECT
        *,
        contains(line, 'ERROR:') AS is_error,
        contains(line, 'duplicate key value violates unique constraint') AS is_duplicate,
        trim(regexp_extract(line, '(?s)ERROR:(.*)', 1), ' ') AS message
    FROM (SELECT DISTINCT * FROM import_log)
),
log_totals AS (
    SELECT
        run_id, run_mode, import_exit,
        count(line_no) AS line_count,
        count(*) FILTER (is_error) AS errors,
        count(*) FILTER (is_duplicate) AS duplicates
    FROM log_lines FULL JOIN promotion_runs USING (run_id)
    GROUP BY ALL
)
