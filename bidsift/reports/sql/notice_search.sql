-- The 300 newest notices that mention both "road" and "repair".
-- needs: fact_tender, dim_org
SELECT (row_number() OVER (ORDER BY epublished_at DESC, internal_id))::INTEGER AS rank_no, internal_id,
       epublished_at AS published, title, org_name_raw AS organisation, tender_category AS category, emd_inr AS emd,
       tender_id AS portal_id
FROM fact_tender LEFT JOIN dim_org USING (org_id)
WHERE list_bool_and([contains(lower(concat(title, ' ', work_description)), term) FOR term IN ['road', 'repair']])
QUALIFY rank_no <= 300
