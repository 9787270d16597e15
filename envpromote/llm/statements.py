"""The results of the exactly stated corpus queries, a second time, in DuckDB's SQL.

The statements read the views `documents` and `benchmark`. They compare whole lines and passages
where the operators compare hashes, and serve only to test those.
"""

QUALITY_VERDICTS_SQL = r"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, source, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        count(DISTINCT body) OVER (PARTITION BY source) AS host_documents
    FROM documents
), placed AS (
    SELECT doc, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs
), triples AS (
    SELECT doc, place, word || ' ' || lead(word) OVER own || ' ' || lead(word, 2) OVER own AS triple
    FROM placed WINDOW own AS (PARTITION BY doc ORDER BY place)
), repeated AS (
    SELECT doc, place FROM triples WHERE triple IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc, triple) > 1
), repeats AS (
    SELECT doc, count(DISTINCT place + shift) AS n FROM repeated, range(3) shifts(shift) GROUP BY doc
), split AS (
    SELECT doc, source, md5(body) AS content, host_documents, string_split(body, chr(10)) AS lines
    FROM docs
), numbered AS (
    SELECT * EXCLUDE (lines), unnest(lines) AS line, generate_subscripts(lines, 1) - 1 AS line_no
    FROM split
), normalised AS (
    SELECT *, regexp_extract_all(lower(line), '[^\x20\x09-\x0D]+') AS words,
        regexp_replace(array_to_string(words, ' '), '[0-9]+', '0', 'g') AS form
    FROM numbered
), judged AS (
    SELECT *, count(DISTINCT content) OVER (PARTITION BY source, form)
        > greatest(4, least(0.01 * host_documents, 1000)) AS removed
    FROM normalised WHERE len(words) > 0
), line_totals AS (
    SELECT doc, count(*) - count(DISTINCT line) AS n_dup,
        string_agg(line_no, ',' ORDER BY line_no) FILTER (removed) AS line_numbers,
        sum(len(words)) FILTER (removed) AS n_gone
    FROM judged GROUP BY doc
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    coalesce(n_dup, 0) AS n_dup_lines,
    coalesce(repeats.n, 0) AS n_repeat_words,
    n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
    NOT base_failed AND 2 * coalesce(n_gone, 0) <= n_words AS kept,
    coalesce(line_numbers, '') AS removed_lines,
    coalesce(n_gone, 0)::BIGINT AS n_removed_words
FROM docs LEFT JOIN repeats USING (doc) LEFT JOIN line_totals USING (doc)
"""

REPEATED_PASSAGES_SQL = r"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc, doc_id, len(words) AS size, unnest(words) AS word,
        generate_subscripts(words, 1) AS place
    FROM docs
), passages AS (
    SELECT *, string_agg(word, ' ')
        OVER (PARTITION BY doc ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING) AS passage
    FROM placed
), judged AS (
    SELECT *, place + 49 <= size AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS repeats
    FROM passages
), covered AS (
    SELECT doc, place, word,
        bool_or(repeats IS TRUE) OVER (PARTITION BY doc ORDER BY place ROWS 49 PRECEDING) AS removed
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM docs LEFT JOIN covered USING (doc)
GROUP BY doc, doc_id
"""

BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, is_item, doc_id, coalesce(item_id::VARCHAR, '') AS item,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id, text FROM documents
        UNION ALL BY NAME SELECT true AS is_item, item_id, text FROM benchmark)
), placed AS (
    SELECT doc, is_item, item, least(len(words), 10) AS width, unnest(words) AS word,
        generate_subscripts(words, 1) AS place
    FROM texts
), runs AS MATERIALIZED (
    SELECT *, list(word)
        OVER (PARTITION BY doc ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM placed
), tests AS (
    SELECT DISTINCT item, width, ahead AS phrase FROM runs WHERE is_item AND len(ahead) = width
), probes AS (
    SELECT doc, place, ahead[:widths.width] AS phrase
    FROM runs, (SELECT DISTINCT width FROM tests) widths WHERE NOT is_item
), hits AS (
    SELECT doc, item, unnest(range(place, place + width)) AS hit FROM probes JOIN tests USING (phrase)
), totals AS (
    SELECT doc, count(DISTINCT hit) AS hit_words, count(DISTINCT item) AS items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM hits GROUP BY doc
)
SELECT doc_id, len(words) AS n_words, coalesce(hit_words, 0) AS n_hit, coalesce(items, 0) AS n_items,
    sha256(coalesce(listed, '')) AS items_sha256, n_hit > 0 AS contaminated
FROM texts LEFT JOIN totals USING (doc)
WHERE NOT is_item
"""
