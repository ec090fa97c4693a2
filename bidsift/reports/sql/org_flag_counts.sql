-- Four flag counts for every organisation.
-- needs: dim_org, flag_award
SELECT org_id, count(nullif(COLUMNS('f_(single_bid|zero_bid|short_window|corrigendum)'), false)) AS '\1'
FROM dim_org LEFT JOIN flag_award USING (org_id)
GROUP BY org_id
