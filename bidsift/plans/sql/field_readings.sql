-- Every page field and listing cell of a capture, by its label, read in each way that a text can be read.
-- needs: valid_pages
WITH cells AS (
    SELECT feed, internal_id, unnest(json_keys(page)) AS label, unnest(page ->> '$.*') AS raw FROM valid_pages
    UNION ALL SELECT 'award', internal_id, 'closing_date', closing_date FROM award_listings
    UNION ALL SELECT 'notice', internal_id, label, raw FROM (
        UNPIVOT notice_listings
        ON corrigendum_url, e_published_date, tender_opening_date, bid_submission_closing_date
        INTO NAME label VALUE raw)
)
SELECT feed, internal_id, map_from_entries(list((label, {
    'raw': raw,
    'cleaned': nullif(trim(regexp_replace(raw, '(&[a-z]*amp[a-z]*#?x?[0-9a-fA-F]*;?|[ \t\n\f\r])+', ' ', 'g'), ' '),
        ''),
    'rupees': try(array_to_string(regexp_extract_all(raw, '[0-9.]'), '')::DECIMAL(18, 2)),
    'number': try(array_to_string(regexp_extract_all(raw, '[0-9]'), '')::INTEGER),
    'moment': if(raw SIMILAR TO '(?i) *\d\d?-[a-z]{3}-\d{4} \d\d?:\d\d [ap]m *',
                 try_strptime(trim(raw, ' '), '%d-%b-%Y %I:%M %p'), NULL)
}))) AS field
FROM cells
GROUP BY feed, internal_id
