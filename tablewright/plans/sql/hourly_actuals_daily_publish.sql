-- A day is as long as the time between its two local midnights.
WITH latest AS (
  SELECT *, row_number() OVER (
    PARTITION BY curve_name, tag, issued_at, delivery_start
    ORDER BY updated_at DESC NULLS LAST, ingested_at DESC NULLS LAST, source_file DESC NULLS LAST,
             value DESC NULLS LAST, frequency DESC NULLS LAST, unit DESC NULLS LAST) AS rn
  FROM curve_points
), hourly AS (
  SELECT curve_name, tag, delivery_start, CASE WHEN NOT isnan(value) THEN value END AS usable,
    CAST(timezone('Europe/Zurich', delivery_start::TIMESTAMPTZ) AS DATE) AS local_day
  FROM latest WHERE rn = 1 AND issued_at IS NULL AND delivery_start IS NOT NULL AND upper(trim(frequency)) = 'H'
)
SELECT curve_name, tag, local_day,
  CAST(date_diff('hour', timezone('Europe/Zurich', local_day::TIMESTAMP), timezone('Europe/Zurich', (local_day + 1)::TIMESTAMP)) AS INTEGER) AS hours_expected,
  count(DISTINCT CASE WHEN usable IS NOT NULL THEN date_trunc('hour', delivery_start) END) AS hours_delivered,
  avg(usable) AS mean_value, 'internal-use-only' AS license
FROM hourly GROUP BY curve_name, tag, local_day
