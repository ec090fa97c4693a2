-- Awards per plausible listing year for every vendor and every organisation.
-- needs: fact_award
SELECT entity_kind, entity_id, award_year, count() AS awards
FROM (SELECT award_year, unnest(['vendor', 'org']) AS entity_kind, unnest([vendor_id, org_id]) AS entity_id
      FROM fact_award)
WHERE entity_id IS NOT NULL AND award_year IN range(2010, 2027)
GROUP BY ALL
