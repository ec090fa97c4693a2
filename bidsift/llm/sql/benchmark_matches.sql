-- The ten best documents for each benchmark item by whole-number BM25, from a plain join on terms.
WITH texts AS (
    SELECT 'document' AS side, row_number() OVER () AS row_no, doc_id AS id, text FROM documents
    UNION ALL
    SELECT 'item', row_number() OVER (), item_id, text FROM (SELECT DISTINCT item_id, text FROM benchmark)
), counted AS (
    SELECT side, row_no, id, term, count() AS tf
    FROM (SELECT *, unnest(regexp_extract_all(
                        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
          FROM texts)
    GROUP BY ALL
), postings AS (
    SELECT row_no, id AS doc_id, term, tf, sum(tf) OVER (PARTITION BY row_no) AS n,
           count() OVER (PARTITION BY term) AS df, count(DISTINCT row_no) OVER () AS n_documents, sum(tf) OVER () AS n_terms
    FROM counted WHERE side = 'document'
), scored AS (
    SELECT items.row_no AS item_no, items.id AS item_id, doc_id,
           sum(floor(1000 * ln((2 * n_documents + 2) / (2 * df + 1)))::BIGINT
               * (1_000_000_000 * postings.tf // (1000 * postings.tf + 8 * (10 + 90 * n * n_documents // n_terms)))
           )::BIGINT AS score
    FROM postings JOIN counted AS items USING (term)
    WHERE side = 'item'
    GROUP BY item_no, item_id, postings.row_no, doc_id
)
SELECT item_id, (row_number() OVER (PARTITION BY item_no ORDER BY score DESC, doc_id))::INTEGER AS rank, doc_id, score
FROM scored WHERE score > 0
QUALIFY rank <= 10
