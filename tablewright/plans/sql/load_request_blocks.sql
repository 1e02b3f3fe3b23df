-- Explicit request ranges cut into numbered blocks of their width in days.
WITH r AS (
  SELECT request_id, epoch_us(from_date) AS f, epoch_us(to_date) AS t, block_width_days * 86400000000 AS w
  FROM load_requests
  WHERE from_date IS NOT NULL AND to_date IS NOT NULL AND to_date > from_date AND block_width_days > 0
), b AS (
  SELECT request_id, f, t, w, unnest(range(0, CAST(ceil((t - f) / w) AS BIGINT))) AS k FROM r
), e AS (
  SELECT request_id, k, CAST(floor(f + k * w) AS BIGINT) AS s, least(CAST(floor(f + (k + 1) * w) AS BIGINT), t) AS en
  FROM b
)
SELECT request_id, CAST(k AS INTEGER) AS block_num, make_timestamptz(s) AS start_time, make_timestamptz(en) AS end_time,
       (en - s) / 86400000000.0 AS delta_days, CASE WHEN k = 0 THEN 'overwrite' ELSE 'append' END AS write_mode
FROM e WHERE s < en
