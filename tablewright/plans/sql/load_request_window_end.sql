-- Request time plus a single-unit ISO-8601 duration; other forms give NULL.
WITH p AS (
  SELECT request_id, requested_at, lookback,
         regexp_extract(lookback, '^P(?:T([0-9]+)([SMH])|([0-9]+)([DMY]))$', 1) AS tn,
         regexp_extract(lookback, '^P(?:T([0-9]+)([SMH])|([0-9]+)([DMY]))$', 2) AS tu,
         regexp_extract(lookback, '^P(?:T([0-9]+)([SMH])|([0-9]+)([DMY]))$', 3) AS dn,
         regexp_extract(lookback, '^P(?:T([0-9]+)([SMH])|([0-9]+)([DMY]))$', 4) AS du
  FROM load_requests
)
SELECT request_id, requested_at, lookback,
  CASE WHEN tu = 'S' THEN requested_at + to_seconds(CAST(tn AS BIGINT))
       WHEN tu = 'M' THEN requested_at + to_minutes(CAST(tn AS BIGINT))
       WHEN tu = 'H' THEN requested_at + to_hours(CAST(tn AS BIGINT))
       WHEN du = 'D' THEN requested_at + to_days(CAST(dn AS INTEGER))
       WHEN du = 'M' THEN requested_at + to_months(CAST(dn AS INTEGER))
       WHEN du = 'Y' THEN requested_at + to_years(CAST(dn AS INTEGER)) END AS window_end
FROM p
