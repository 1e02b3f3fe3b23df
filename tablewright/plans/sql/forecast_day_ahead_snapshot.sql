-- Newest forecast per delivery among those that arrived by noon on the day before.
WITH known AS (
  SELECT *, date_trunc('day', delivery_start) - INTERVAL 12 HOUR AS cutoff_at FROM curve_points
  WHERE issued_at IS NOT NULL AND delivery_start IS NOT NULL
)
SELECT curve_name, tag, delivery_start, cutoff_at, issued_at, updated_at, ingested_at, value FROM (
  SELECT *, row_number() OVER (PARTITION BY curve_name, tag, delivery_start
    ORDER BY issued_at DESC, updated_at DESC NULLS LAST, ingested_at DESC, source_file DESC,
             value DESC NULLS LAST) AS rn
  FROM known WHERE ingested_at <= cutoff_at
) WHERE rn = 1
