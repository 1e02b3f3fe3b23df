-- The enabled curve-point rules: errors delivery_not_null, issued_before_delivery; the rest warnings.
WITH f AS (SELECT *, coalesce(delivery_start IS NOT NULL, FALSE) AS p100,
         coalesce(value IS NOT NULL, FALSE) AS p200,
         coalesce(value BETWEEN -3000 AND 20000, FALSE) AS p300,
         coalesce(frequency IN ('H', 'D', '15MIN'), FALSE) AS p400,
         coalesce(issued_at IS NULL OR issued_at <= delivery_start, FALSE) AS p500,
         coalesce(count(*) OVER (PARTITION BY curve_name, tag, issued_at, delivery_start, updated_at) = 1, FALSE) AS p700,
         coalesce(value > 0, FALSE) AS p1300 FROM curve_points)
SELECT curve_name, tag, issued_at, delivery_start, frequency, value, unit, updated_at, ingested_at, source_file FROM f WHERE p100 AND p500
