-- Every capture whose winner has a vendor key.
-- needs: stg_award
WITH winners AS (
    SELECT internal_id, winner_name_raw, winner_addr_raw,
           ['m s', 'messrs', 'pvt', 'private', 'ltd', 'limited', 'llp', 'inc', 'co', 'company', 'and co', 'enterprises',
            'enterprise', 'constructions', 'construction', 'industries', 'india', 'the'] AS noise_words
    FROM stg_award
)
SELECT internal_id, winner_name_raw, winner_addr_raw,
       winner_name_raw.lower().regexp_replace('[^a-z0-9]', ' ', 'g')
           .regexp_replace('\b(' || array_to_string(noise_words, '|') || ')\b', '', 'g')
           .regexp_extract_all('[a-z0-9]+').array_to_string(' ') AS name_norm,
       md5(name_norm) AS vendor_id
FROM winners
WHERE length(name_norm) > 0
