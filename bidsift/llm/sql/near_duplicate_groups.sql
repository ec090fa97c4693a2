WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded
), shingled AS (
    SELECT DISTINCT doc_id,
           concat_ws(' ', word, lead(word, 1) OVER text, lead(word, 2) OVER text, lead(word, 3) OVER text) AS shingle
    FROM placed
    WINDOW text AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n_words - 3, 1)
), sized AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM worded LEFT JOIN shingled USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT a.doc_id, b.doc_id AS other_id
    FROM (shingled JOIN sized USING (doc_id)) a JOIN (shingled JOIN sized USING (doc_id)) b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 85 * (a.n_shingles + b.n_shingles - count(*))
), reached(doc_id, other_id) AS (
    SELECT doc_id, doc_id FROM sized
    UNION
    SELECT reached.doc_id, links.other_id FROM reached JOIN links ON links.doc_id = reached.other_id
)
SELECT doc_id, n_shingles, min(other_id) AS component_id, count(*) AS component_size, doc_id = min(other_id) AS kept
FROM sized JOIN reached USING (doc_id)
GROUP BY doc_id, n_shingles
