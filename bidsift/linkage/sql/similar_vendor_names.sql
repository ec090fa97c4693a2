-- Vendors whose trigram similarity is at least 0.7, found by counting every shared trigram of every pair.
-- needs: dim_vendor
WITH grams AS (
    SELECT vendor_id, name_norm, len(own) AS size, unnest(own) AS gram
    FROM (SELECT *, list_distinct([name_norm[i : i + 2] FOR i IN range(1, length(name_norm) - 1)]) AS own
          FROM dim_vendor)
)
SELECT one.vendor_id, other.vendor_id AS other_vendor_id, one.name_norm, other.name_norm AS other_name_norm,
       count() / (one.size + other.size - count()) AS similarity
FROM grams AS one JOIN grams AS other USING (gram)
WHERE one.vendor_id < other.vendor_id
GROUP BY one.vendor_id, other.vendor_id, one.name_norm, other.name_norm, one.size, other.size
HAVING similarity >= 0.7
