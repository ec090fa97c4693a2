-- Every capture with the copy that is kept in its place.
-- needs: stg_award
SELECT internal_id, ids[1] AS kept_id, internal_id = ids[1] AS is_kept, len(ids) AS n_copies
FROM (SELECT list(internal_id ORDER BY NOT has_detail, scraped_at DESC NULLS LAST, internal_id) AS ids
      FROM stg_award
      GROUP BY org_name_raw, tender_id, ref_no, title, winner_name_raw, contract_value_raw, contract_at, bids_received),
     unnest(ids) AS copies(internal_id)
