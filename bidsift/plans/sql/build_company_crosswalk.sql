-- How many vendors the crosswalk covers.
-- needs: dim_vendor, vendor_company
UNPIVOT (SELECT count() AS "vendors total", count(match_type) AS "vendors matched (exact)",
                count(if(namesakes = 1, 1, NULL)) AS "matched - unambiguous (1 namesake)",
                count(if(status IN ('STOF', 'UPSO', 'ULQD', 'AMAL', 'DISD', 'CLLD'), 1, NULL))
                    AS "matched - STRUCK OFF / dead"
         FROM dim_vendor LEFT JOIN vendor_company USING (vendor_id))
ON COLUMNS(*) INTO NAME metric VALUE v
