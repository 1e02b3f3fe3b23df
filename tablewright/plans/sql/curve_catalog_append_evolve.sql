-- The catalogue with the raw feed appended and the feed's new columns added.
SELECT *, NULL::BIGINT AS resolution_minutes, NULL::TIMESTAMPTZ AS valid_from FROM curves
UNION ALL
SELECT NULL, vendor, curve_name, curve_type, frequency, unit, commodity, country, region, time_zone, description,
       NULL, NULL, updated_at, updated_by, NULL, resolution_minutes, valid_from
FROM curve_feed
