-- The totals of each search of the watchlist.
-- needs: watched_topics
SELECT keywords, count(internal_id) AS n_awards, sum(contract_value_inr) FILTER (NOT value_is_suspect) AS total_value,
       count() FILTER (bids = 1) AS n_single_bid, count(DISTINCT org_id) AS n_orgs,
       count(DISTINCT vendor_id) AS n_vendors
FROM watched_topics GROUP BY keywords
