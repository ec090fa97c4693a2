-- The differences between the sources of each language, from the full matrix of sources and kept terms.
WITH texts AS (
    SELECT row_number() OVER () AS row_no, ifnull(lang, '') AS lang, ifnull(source, '') AS source,
           regexp_extract_all(translate(ifnull(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms
    FROM documents
), uses AS (
    SELECT row_no, lang, source, unnest(terms) AS term FROM texts
), sources AS (
    SELECT DISTINCT lang, source FROM texts
), kept AS (
    SELECT lang, term, 1 + 1_000_000_000 * (count() + 2) // sum(count() + 2) OVER (PARTITION BY lang) AS q
    FROM uses GROUP BY lang, term HAVING count(DISTINCT row_no) >= 10
), shares AS (
    SELECT lang, source, term, q, count(row_no) AS n,
           1 + 1_000_000_000 * (n + 2) // sum(n + 2) OVER (PARTITION BY lang, source) AS p
    FROM sources JOIN kept USING (lang) LEFT JOIN uses USING (lang, source, term)
    GROUP BY lang, source, term, q
), summed AS (
    SELECT lang, own.source, other.source AS item, sum((own.p - other.p) * (own.p - other.p) // (own.p + other.p)) AS value
    FROM shares AS own JOIN shares AS other USING (lang, term)
    GROUP BY ALL
), parts AS (
    SELECT lang, source, 'pair' AS part, item, ifnull(value, 0) AS value
    FROM sources JOIN sources AS others(lang, item) USING (lang) LEFT JOIN summed USING (lang, source, item)
    WHERE source <> item
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q) FROM shares WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
       (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INTEGER AS rank
FROM parts
QUALIFY part = 'pair' OR rank <= 10
