-- Every listing that names a buyer, with the buyer's keys and the type that the listing votes for.
-- needs: stg_award, stg_tender, org_name_keys
SELECT org_id, name_norm, top_name, org_name_raw, portal_type,
       ifnull(label, nullif(trim(org_type_raw, ' '), '')) AS vote
FROM (SELECT org_name_raw, portal_type, org_type_raw FROM stg_tender
      UNION ALL BY NAME
      SELECT org_name_raw, portal_type FROM stg_award)
JOIN org_name_keys USING (org_name_raw)
LEFT JOIN (VALUES
    ('central govt. ministry/department', 'Central'), ('public sector undertakings', 'PSU'),
    ('public sector banks', 'Bank'), ('state govt. and ut', 'State'), ('state government', 'State'),
    ('autonomous bos', 'Autonomous Body'), ('autonomous bodies', 'Autonomous Body'),
    ('statutory bos', 'Statutory Body'), ('statutory bodies', 'Statutory Body'), ('other govt. organization', 'Other')
) AS org_types(spelling, label) ON spelling = lower(trim(org_type_raw, ' '))
