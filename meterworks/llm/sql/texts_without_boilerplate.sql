WITH lines AS (
    SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT doc_id, source, string_split(text, chr(10)) AS parts FROM documents WHERE text <> '')
), judged AS (
    SELECT doc_id, line, place, content <> '' AND count(DISTINCT source) OVER (PARTITION BY content) >= 5 AS removed
    FROM (SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS content FROM lines)
)
SELECT doc_id, count(line) AS n_lines, count(*) FILTER (removed) AS n_removed,
       CASE WHEN count(text) > 0 THEN coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT removed), '') END
           AS text
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
