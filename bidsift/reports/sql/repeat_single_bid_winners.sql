-- Pairs of vendor and buyer with at least five awards, four in five of them single-bid.
-- needs: trading_pairs, sum_vendor, vendor_identity
SELECT vendor_id, org_id, vendor_name, awards, pair.n_single_bid, pair.total_value, n_orgs = 1 AS sole_buyer,
       match_state, cin, is_dead
FROM trading_pairs AS pair JOIN sum_vendor USING (vendor_id) JOIN vendor_identity USING (vendor_id)
WHERE org_id IS NOT NULL AND awards >= 5 AND 5 * pair.n_single_bid >= 4 * awards
