WITH prod AS (FROM articles_translations WHERE env = 'prod'),
dev AS (
    SELECT *, id IN (SELECT id FROM prod) AS taken FROM articles_translations WHERE env = 'dev'
),
held AS (
    SELECT *, coalesce(
        (SELECT min(id) FROM prod o
            WHERE o.articles_id = d.articles_id AND o.languages_code = d.languages_code),
        (SELECT min(id) FROM dev o
            WHERE o.articles_id = d.articles_id AND o.languages_code = d.languages_code
                AND NOT o.taken AND o.id < d.id)
    ) AS holder
    FROM dev d
)
SELECT
    id, articles_id, languages_code,
    CASE WHEN taken THEN 'id_conflict' WHEN holder IS NOT NULL THEN 'pair_conflict'
        ELSE 'inserted' END AS outcome,
    if(taken, id, holder) AS conflict_id
FROM held
