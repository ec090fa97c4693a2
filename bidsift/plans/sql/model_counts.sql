-- Every count over the five model tables that one of the two quality reports shows.
-- needs: dim_org, dim_vendor, fact_award, fact_tender, flag_award
WITH counted AS (
    SELECT 'fact_award' AS tbl, MAP {
        'rows': count(), 'has_detail': countif(has_detail), 'misaligned_scrape': countif(misaligned_scrape),
        'value_suspect': countif(value_is_suspect), 'value_excluded': countif(value_is_suspect),
        'vq_junk_magnitude': histogram(value_quality)['junk_magnitude'],
        'vq_junk_sequence': histogram(value_quality)['junk_sequence'],
        'vq_review': histogram(value_quality)['review'], 'vq_suspect': histogram(value_quality)['suspect_placeholder'],
        'null_value': count() - count(contract_value_inr), 'null_bids': count() - count(bids_received),
        'matched_to_notice': countif(nullif(tender_id, '') IN (SELECT tender_id FROM notice_listings))
    } AS counts FROM fact_award
    UNION ALL SELECT 'fact_tender', MAP {
        'rows': count(), 'has_detail': countif(has_detail), 'short_window': countif(bid_window_days < 7)
    } FROM fact_tender
    UNION ALL SELECT 'flag_award', MAP {
        'rows': count(), 'single_bid': countif(f_single_bid), 'zero_bid': countif(f_zero_bid)
    } FROM flag_award
    UNION ALL SELECT 'dim_vendor', MAP {'rows': count()} FROM dim_vendor
    UNION ALL SELECT 'dim_org', MAP {'rows': count()} FROM dim_org
)
SELECT tbl, unnest(map_keys(counts)) AS metric, ifnull(unnest(map_values(counts)), 0)::BIGINT AS v FROM counted
