-- One row per top-level buyer.
-- needs: org_mentions
WITH elected AS (
    SELECT DISTINCT ON (org_id) org_id, vote AS org_type
    FROM org_mentions WHERE vote IS NOT NULL GROUP BY org_id, vote ORDER BY count(*) DESC, vote
), bodies AS (
    SELECT org_id, name_norm, min(top_name) AS org_name_raw, max(portal_type) AS portal FROM org_mentions GROUP BY ALL
)
SELECT org_id, org_name_raw, name_norm, org_type,
       if(org_type IN ('Central', 'State', 'PSU', 'Bank'), lower(org_type),
          if(portal IN ('central', 'state'), portal, 'other')) AS govt_level
FROM bodies LEFT JOIN elected USING (org_id)
