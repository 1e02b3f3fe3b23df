-- Issue-to-receipt time as ISO-8601 text in one truncated unit.
WITH g AS (
  SELECT payload_id, issued_at, received_at,
         CAST(trunc(epoch_us(received_at) - epoch_us(issued_at)) / 1000000 AS BIGINT) AS us
  FROM series_payloads
), s AS (
  SELECT *, CASE WHEN us IS NULL THEN NULL
                 WHEN us >= 0 THEN CAST(floor(us) AS BIGINT) ELSE -CAST(floor(-us) AS BIGINT) END AS sec
  FROM g
)
SELECT payload_id, issued_at, received_at,
  CASE WHEN sec IS NULL THEN NULL
       WHEN sec < 0 THEN 'PT-' || CAST(-sec AS VARCHAR) || 'S'
       WHEN sec < 60 THEN 'PT' || CAST(sec AS VARCHAR) || 'S'
       WHEN sec < 3600 THEN 'PT' || CAST(sec // 60 AS VARCHAR) || 'M'
       WHEN sec < 86400 THEN 'PT' || CAST(sec // 3600 AS VARCHAR) || 'H'
       WHEN sec < 2592000 THEN 'P' || CAST(sec // 86400 AS VARCHAR) || 'D'
       WHEN sec < 31536000 THEN 'P' || CAST(sec // 2592000 AS VARCHAR) || 'M'
       ELSE 'P' || CAST(sec // 31536000 AS VARCHAR) || 'Y' END AS latency
FROM s
