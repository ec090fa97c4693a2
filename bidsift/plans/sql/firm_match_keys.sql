-- Every name of a company or a vendor that has a match key.
-- needs: dim_vendor
WITH firms AS (
    SELECT firm, ['p ltd', 'private', 'pvt', 'limited', 'ltd', 'opc', 'llp', 'company', 'co', 'corporation', 'corp',
                  'incorporated', 'inc'] AS legal_forms
    FROM (SELECT company_name AS firm FROM company_register UNION SELECT name_raw FROM dim_vendor)
)
SELECT firm,
       firm.lower().regexp_replace('^\s*m\s*[/.]?\s*s[.,]?\s+', '').regexp_extract_all('[a-z0-9]+').array_to_string(' ')
           .regexp_replace('\b(' || array_to_string(legal_forms, '|') || ')\b', '', 'g')
           .regexp_extract_all('[a-z0-9]+').array_to_string(' ') AS match_key
FROM firms
WHERE length(match_key) > 0
