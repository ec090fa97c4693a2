-- Every vendor's company, where its name is unambiguous.
-- needs: dim_vendor, vendor_company
WITH cards AS (
    SELECT vendor_id, cin, company_name, ifnull(label, status) AS status_label, dead IS TRUE AS is_dead, reg_date,
           reg_state, paidup_capital
    FROM vendor_company LEFT JOIN (VALUES
        ('ACTV', 'Active', false), ('STOF', 'Struck Off', true), ('UPSO', 'Under process of striking off', true),
        ('AMAL', 'Amalgamated', true), ('ULQD', 'Under Liquidation', true), ('DISD', 'Dissolved', true),
        ('CLLP', 'Converted to LLP', false), ('CLLD', 'Converted to LLP & Dissolved', true),
        ('NAEF', 'Not available for e-filing', false), ('D455', 'Dormant (u/s 455)', false)
    ) AS statuses(status, label, dead) USING (status)
    WHERE namesakes = 1
)
SELECT vendor_id, if(namesakes IS NULL, 'none', if(namesakes = 1, 'likely', 'ambiguous')) AS match_state,
       cards.* EXCLUDE (vendor_id)
FROM dim_vendor LEFT JOIN vendor_company USING (vendor_id) LEFT JOIN cards USING (vendor_id)
