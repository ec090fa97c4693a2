-- Every vendor's 500 largest awards.
-- needs: listed_awards
SELECT vendor_id,
       (row_number() OVER (PARTITION BY vendor_id ORDER BY contract_value_inr DESC, internal_id))::INTEGER AS rank_no,
       internal_id, award_year, title, organisation, value_cr, bids, portal_id
FROM listed_awards WHERE vendor_id IS NOT NULL
QUALIFY rank_no <= 500
