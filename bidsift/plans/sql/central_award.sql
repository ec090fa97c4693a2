-- The chain below the buyer of every central-portal capture.
SELECT internal_id,
       nullif(org_name.regexp_extract('(?s)\|\|(.*)', 1).replace('||', ' / ')
                  .regexp_extract_all('[^ \t\n\f\r]+').array_to_string(' '), '') AS sub_unit
FROM award_listings
WHERE portal_type = 'central'
