-- Hours between first and last that no usable value covers, grouped into unbroken runs.
WITH covered AS (
  SELECT DISTINCT curve_name, date_trunc('hour', delivery_start) AS h FROM curve_points
  WHERE issued_at IS NULL AND delivery_start IS NOT NULL AND upper(trim(frequency)) = 'H'
    AND value IS NOT NULL AND NOT isnan(value)
), every AS (
  SELECT curve_name, unnest(generate_series(min(h), max(h), INTERVAL 1 HOUR)) AS h FROM covered GROUP BY curve_name
), missing AS (
  SELECT *, h - INTERVAL 1 HOUR * row_number() OVER (PARTITION BY curve_name ORDER BY h) AS run
  FROM every ANTI JOIN covered USING (curve_name, h)
)
SELECT curve_name, min(h) AS from_date, max(h) + INTERVAL 1 HOUR AS to_date, count(*) AS missing_hours
FROM missing GROUP BY curve_name, run
