-- Every organisation's 50 most frequent winners.
-- needs: trading_pairs, dim_vendor
SELECT org_id, (row_number() OVER (PARTITION BY org_id ORDER BY awards DESC, vendor_id))::INTEGER AS rank_no,
       vendor_id, name_raw AS vendor, awards,
       round(1000 * awards / sum(awards) OVER (PARTITION BY org_id)) / 10 AS share_pct,
       value_cr, disclosed_cr, round(1000 * n_single_bid / awards) / 10 AS single_bid_pct
FROM trading_pairs JOIN dim_vendor USING (vendor_id) WHERE org_id IS NOT NULL
QUALIFY rank_no <= 50
