-- The catalogue replaced by the latest feed record per key through a column list.
SELECT NULL AS curve_id, vendor, curve_name, curve_type, frequency, unit, commodity, country, region, time_zone,
       description, TIMESTAMPTZ '2027-01-01 00:00:00+00' AS created_at, 'loader' AS created_by, updated_at, updated_by,
       NULL AS table_id
FROM (
  SELECT *, row_number() OVER (PARTITION BY vendor, curve_name
    ORDER BY valid_from DESC NULLS LAST, updated_at DESC NULLS LAST, unit DESC NULLS LAST,
             commodity DESC NULLS LAST, country DESC NULLS LAST, region DESC NULLS LAST,
             time_zone DESC NULLS LAST, description DESC NULLS LAST) AS rn
  FROM curve_feed
) WHERE rn = 1
