-- The award fact with what summaries add up: 1 or 0 for a single bid, and the value if it can be trusted.
-- needs: fact_award
SELECT *, if(bids_received = 1, 1, 0) AS single, if(value_is_suspect, NULL, contract_value_inr) AS disclosed
FROM fact_award
