-- Every vendor's first 50 neighbours, found by pairing all vendors of an address.
-- needs: dim_vendor
SELECT own.vendor_id, other.vendor_id AS other_vendor_id, other.name_raw AS other_vendor, address_hash,
       count() OVER (PARTITION BY own.vendor_id) AS n_others
FROM dim_vendor AS own JOIN dim_vendor AS other USING (address_hash)
WHERE own.address_raw IS NOT NULL AND own.vendor_id <> other.vendor_id
QUALIFY row_number() OVER (PARTITION BY own.vendor_id ORDER BY other.vendor_id) <= 50
