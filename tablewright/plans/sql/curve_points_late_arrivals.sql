-- Rows that arrived after a newer version of the same key had landed (pairwise definition).
SELECT r.curve_name, r.tag, r.issued_at, r.delivery_start, r.frequency, r.value, r.unit, r.updated_at,
       r.ingested_at, r.source_file,
       max(s.updated_at) AS newer_updated_at,
       CAST(floor(epoch_us(r.ingested_at - min(s.ingested_at)) / 1000000) AS BIGINT) AS lag_seconds
FROM (SELECT *, row_number() OVER () AS rid FROM curve_points) r
JOIN curve_points s
  ON r.curve_name IS NOT DISTINCT FROM s.curve_name AND r.tag IS NOT DISTINCT FROM s.tag
 AND r.issued_at IS NOT DISTINCT FROM s.issued_at AND r.delivery_start IS NOT DISTINCT FROM s.delivery_start
 AND s.ingested_at < r.ingested_at AND s.updated_at > r.updated_at
GROUP BY r.rid, r.curve_name, r.tag, r.issued_at, r.delivery_start, r.frequency, r.value, r.unit, r.updated_at,
         r.ingested_at, r.source_file
