-- One company per match key, with the number of its namesakes.
-- needs: typed_register, firm_match_keys
SELECT match_key,
       unnest(first(company ORDER BY status <> 'ACTV', reg_date DESC, cin, company_name, status, reg_state,
           paidup_capital)),
       count() AS namesakes
FROM typed_register AS company JOIN firm_match_keys ON firm = company_name
GROUP BY match_key
