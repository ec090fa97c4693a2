-- Awards per scored flag.
-- needs: flag_award
SELECT unnest(['Single bid', 'Zero bids', 'Short window', 'Low EMD', 'High fee', 'Corrigendum']) AS flag,
       ifnull(unnest([countif(f_single_bid), countif(f_zero_bid), countif(f_short_window), countif(f_low_emd),
                      countif(f_high_fee), countif(f_corrigendum)]), 0)::BIGINT AS n
FROM flag_award
