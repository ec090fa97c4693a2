-- Every award that each search of the watchlist finds.
-- needs: watched_topics
SELECT keywords, internal_id, award_year, title, org_id, winner, value_cr, bids, portal_id
FROM watched_topics WHERE internal_id IS NOT NULL
