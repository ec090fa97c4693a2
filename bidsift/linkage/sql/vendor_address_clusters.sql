-- The vendors that chains of shared addresses connect, by passing the smallest id along every link.
-- needs: winner_keys, sum_vendor
WITH RECURSIVE seats AS (
    SELECT DISTINCT vendor_id, lower(winner_addr_raw) AS address FROM winner_keys WHERE length(winner_addr_raw) >= 5
), links AS (
    SELECT DISTINCT own.vendor_id AS source, other.vendor_id AS target FROM seats AS own
    JOIN seats AS other USING (address)
), labels(vendor_id, cluster_id) USING KEY (vendor_id) AS (
    SELECT vendor_id, vendor_id FROM sum_vendor
    UNION ALL
    SELECT target, min(offered.cluster_id)
    FROM labels AS offered JOIN links ON source = offered.vendor_id
    JOIN recurring.labels AS held ON held.vendor_id = target
    WHERE offered.cluster_id < held.cluster_id GROUP BY target
)
SELECT vendor_id, cluster_id, count() OVER members AS cluster_size,
       (sum(n_awards) OVER members)::BIGINT AS cluster_awards
FROM labels JOIN sum_vendor USING (vendor_id)
WINDOW members AS (PARTITION BY cluster_id)
