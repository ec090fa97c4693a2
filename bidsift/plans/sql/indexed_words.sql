-- Every word of the award and notice texts, with the records that hold it.
-- needs: fact_award, fact_tender
WITH texts AS (
    SELECT 'award' AS feed, internal_id, unnest([title, description]) AS text FROM fact_award
    UNION ALL SELECT 'notice', internal_id, unnest([title, work_description]) FROM fact_tender
)
SELECT feed, word, count(DISTINCT internal_id) AS n_records, min(internal_id) AS first_id, max(internal_id) AS last_id
FROM (SELECT feed, internal_id, unnest(string_split(lower(text), ' ')) AS word FROM texts)
WHERE word <> ''
GROUP BY feed, word
