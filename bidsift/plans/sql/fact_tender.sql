-- One row per captured notice.
-- needs: stg_tender, org_name_keys
SELECT internal_id, tender_id, source_url, status, org_id, title, work_description,
       nullif(trim(tender_category, ' '), '') AS tender_category,
       ifnull(label, nullif(trim(tender_type_raw, ' '), '')) AS tender_type,
       COLUMNS('^product_|^location$|_inr$|^(epublished|bid|doc)_.*at$'), has_corrigendum, scraped_at, has_detail,
       (bid_end_at::DATE - epublished_at::DATE)::INTEGER AS bid_window_days
FROM stg_tender
LEFT JOIN org_name_keys USING (org_name_raw)
LEFT JOIN (VALUES
    ('works', 'Works'), ('goods', 'Goods'), ('services', 'Services'), ('limited', 'Limited'), ('open', 'Open'),
    ('open/advertised', 'Open')
) AS types(spelling, label) ON spelling = lower(trim(tender_type_raw, ' '))
