WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id, string_agg(translate(word, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ' ')
        OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS shingle
    FROM {{document_words}} QUALIFY place <= greatest(n_words - 3, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS first_id, b.doc_id AS second_id, count(*) AS n_shared
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT first_id, second_id FROM shared JOIN sizes a ON a.doc_id = first_id JOIN sizes b ON b.doc_id = second_id
    WHERE 100 * n_shared >= 80 * (a.n_shingles + b.n_shingles - n_shared)
), reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT doc_id, second_id FROM reach JOIN links ON first_id = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id, min(reached) = doc_id AS kept
FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, n_shingles
