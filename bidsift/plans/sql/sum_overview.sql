-- The headline numbers.
-- needs: counted_awards, dim_org
SELECT count() AS total_awards, (SELECT count() FROM notice_listings) AS total_tenders,
       count(DISTINCT vendor_id) AS total_vendors, (SELECT count() FROM dim_org) AS total_orgs,
       sum(disclosed) AS total_value, ifnull(sum(single), 0)::BIGINT AS n_single_bid,
       round(1000 * sum(single) / count()) / 10 AS single_bid_pct,
       ifnull(if(total_value >= 1_000_000_000_000, format('₹{:,.2f} lakh Cr', round(total_value, -10) / 1e12),
                 format('₹{:,.2f} Cr', round(total_value, -5) / 1e7)), '-') AS total_value_label
FROM counted_awards
