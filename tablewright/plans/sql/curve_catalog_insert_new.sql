-- The catalogue plus every feed row whose key (plain equality) it lacks.
SELECT * FROM curves
UNION ALL
SELECT NULL AS curve_id, f.vendor, f.curve_name, f.curve_type, f.frequency, f.unit, f.commodity, f.country,
       f.region, f.time_zone, f.description, TIMESTAMPTZ '2027-01-01 00:00:00+00' AS created_at, 'loader' AS created_by,
       coalesce(f.updated_at, TIMESTAMPTZ '2027-01-01 00:00:00+00') AS updated_at, coalesce(f.updated_by, 'loader') AS updated_by,
       NULL AS table_id
FROM curve_feed f
WHERE NOT EXISTS (SELECT 1 FROM curves c WHERE c.vendor = f.vendor AND c.curve_name = f.curve_name)
