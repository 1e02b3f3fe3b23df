-- Range to download per load request: explicit, full, or delta from the last loaded day.
WITH last AS (
  SELECT curve_name, date_trunc('day', max(delivery_start)) AS last_day FROM curve_points GROUP BY curve_name
)
SELECT r.request_id, r.curve_id,
  CASE WHEN r.from_date IS NOT NULL AND r.to_date IS NOT NULL THEN 'explicit'
       WHEN coalesce(r.full_load, false) THEN 'full' ELSE 'delta' END AS mode,
  CASE WHEN r.from_date IS NOT NULL AND r.to_date IS NOT NULL THEN r.from_date
       WHEN coalesce(r.full_load, false) THEN TIMESTAMPTZ '2026-01-01 00:00:00+00'
       ELSE coalesce(l.last_day, TIMESTAMPTZ '2026-12-31 00:00:00+00') - to_days(coalesce(r.window_days, 0)) END
    AS range_start,
  CASE WHEN r.from_date IS NOT NULL AND r.to_date IS NOT NULL THEN r.to_date
       ELSE TIMESTAMPTZ '2027-01-01 00:00:00+00' END AS range_end
FROM load_requests r LEFT JOIN curves c ON r.curve_id = c.curve_id LEFT JOIN last l ON c.curve_name = l.curve_name
