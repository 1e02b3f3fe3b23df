-- Forecast points from the latest payload (by arrival, then id) per point key.
WITH v AS (
  SELECT payload_id, tag, issued_at, curve_name, received_at, payload FROM series_payloads WHERE json_valid(payload)
), p AS (
  SELECT payload_id, tag, issued_at, curve_name, received_at,
         unnest(CAST(json_extract(payload, '$.points') AS JSON[])) AS pt
  FROM v
), pts AS (
  SELECT curve_name, tag, issued_at,
         make_timestamptz(CAST(json_extract(pt, '$[0]') AS BIGINT) * 1000) AS value_at,
         CAST(json_extract(pt, '$[1]') AS DOUBLE) AS value, payload_id, received_at
  FROM p
)
SELECT curve_name, tag, issued_at, value_at, value, payload_id, received_at FROM (
  SELECT *, row_number() OVER (PARTITION BY curve_name, tag, issued_at, value_at
                               ORDER BY received_at DESC, payload_id DESC) AS rn FROM pts
) WHERE rn = 1
