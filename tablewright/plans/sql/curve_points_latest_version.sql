-- Newest version of every curve point: key parts null-safe, newest update first.
SELECT curve_name, tag, issued_at, delivery_start, frequency, value, unit, updated_at, ingested_at, source_file
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY curve_name, tag, issued_at, delivery_start
    ORDER BY updated_at DESC NULLS LAST, ingested_at DESC NULLS LAST, source_file DESC NULLS LAST,
             value DESC NULLS LAST, frequency DESC NULLS LAST, unit DESC NULLS LAST) AS rn
  FROM curve_points
) WHERE rn = 1
