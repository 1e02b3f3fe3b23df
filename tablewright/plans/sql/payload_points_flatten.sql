-- One row per point of every payload that is valid JSON.
WITH v AS (
  SELECT payload_id, tag, issued_at, curve_name, payload FROM series_payloads WHERE json_valid(payload)
), p AS (
  SELECT payload_id, tag, issued_at, curve_name,
         unnest(CAST(json_extract(payload, '$.points') AS JSON[])) AS pt
  FROM v
)
SELECT payload_id, tag, issued_at, curve_name,
       make_timestamptz(CAST(json_extract(pt, '$[0]') AS BIGINT) * 1000) AS value_at,
       CAST(json_extract(pt, '$[1]') AS DOUBLE) AS value
FROM p
