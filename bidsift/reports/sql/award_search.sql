-- The 300 largest awards that mention both "road" and "repair".
-- needs: listed_awards
SELECT (row_number() OVER (ORDER BY contract_value_inr DESC, internal_id))::INTEGER AS rank_no,
       internal_id, award_year, title, organisation, winner, value_cr, portal_id
FROM listed_awards
WHERE list_bool_and([contains(lower(concat(title, ' ', description)), term) FOR term IN ['road', 'repair']])
QUALIFY rank_no <= 300
