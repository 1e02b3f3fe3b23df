-- The stored extract with its parameters filled in.
SELECT curve_name, tag, issued_at, delivery_start, value, updated_at FROM curve_points
WHERE curve_name = 'eu.pwr.spot.price.fc.h' AND delivery_start >= TIMESTAMPTZ '2026-12-01 00:00:00+00'
