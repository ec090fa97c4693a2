-- One row per vendor key.
-- needs: winner_keys
SELECT vendor_id, min(winner_name_raw) AS name_raw, name_norm, min(winner_addr_raw) AS address_raw,
       md5(ifnull(lower(address_raw), '')) AS address_hash
FROM winner_keys
GROUP BY vendor_id, name_norm
