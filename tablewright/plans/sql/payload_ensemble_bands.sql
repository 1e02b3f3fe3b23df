-- Statistics over the members of the forecast points that an ingest of all payloads leaves.
WITH forecast AS (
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
)
SELECT curve_name, issued_at, value_at, count(*) AS members, avg(value) AS mean_value, min(value) AS min_value,
       max(value) AS max_value, quantile_cont(value, 0.1) AS p10, quantile_cont(value, 0.5) AS p50,
       quantile_cont(value, 0.9) AS p90
FROM forecast WHERE tag IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)
GROUP BY curve_name, issued_at, value_at
