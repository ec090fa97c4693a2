-- The awards with a page that differs from the kept one.
-- needs: stg_award, award_dedup
SELECT kept_id AS internal_id, count() AS n_pages,
       min(page.scraped_at) AS first_scraped_at, max(page.scraped_at) AS last_scraped_at,
       concat_ws(', ',
           max(if(page.description IS DISTINCT FROM kept.description, 'description', NULL)),
           max(if(page.tender_type_raw IS DISTINCT FROM kept.tender_type_raw, 'tender_type_raw', NULL)),
           max(if(page.winner_addr_raw IS DISTINCT FROM kept.winner_addr_raw, 'winner_addr_raw', NULL)),
           max(if(page.org_name_detail IS DISTINCT FROM kept.org_name_detail, 'org_name_detail', NULL)),
           max(if(page.published_at IS DISTINCT FROM kept.published_at, 'published_at', NULL))) AS changed_fields
FROM stg_award AS page JOIN award_dedup USING (internal_id) JOIN stg_award AS kept ON kept.internal_id = kept_id
WHERE page.has_detail
GROUP BY kept_id
HAVING changed_fields <> ''
