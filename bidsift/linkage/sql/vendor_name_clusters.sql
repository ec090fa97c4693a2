-- The vendors that chains of single edits connect. One edit leaves the first or the last four characters as they are.
-- needs: dim_vendor, sum_vendor
WITH RECURSIVE ends AS (
    SELECT vendor_id, name_norm, unnest([name_norm[:4] || '<', '>' || name_norm[-4:]]) AS tip
    FROM dim_vendor WHERE length(name_norm) >= 10
), links AS (
    SELECT DISTINCT own.vendor_id AS source, other.vendor_id AS target
    FROM ends AS own JOIN ends AS other USING (tip) WHERE levenshtein(own.name_norm, other.name_norm) = 1
), labels(vendor_id, smallest) USING KEY (vendor_id) AS (
    SELECT vendor_id, vendor_id FROM sum_vendor
    UNION ALL
    SELECT target, min(offered.smallest)
    FROM labels AS offered JOIN links ON source = offered.vendor_id
    JOIN recurring.labels AS held ON held.vendor_id = target
    WHERE offered.smallest < held.smallest GROUP BY target
)
SELECT vendor_id, first(vendor_id ORDER BY n_awards DESC, vendor_id) OVER members AS cluster_id,
       count() OVER members AS cluster_size, (sum(n_awards) OVER members)::BIGINT AS cluster_awards
FROM labels JOIN sum_vendor USING (vendor_id)
WINDOW members AS (PARTITION BY smallest)
