-- How many awards have a notice.
-- needs: fact_award, notice_collapse
SELECT count() AS total_awards, count(notice_collapse.internal_id) AS matched,
       100 * matched / nullif(total_awards, 0) AS matched_pct
FROM fact_award LEFT JOIN notice_collapse USING (tender_id)
