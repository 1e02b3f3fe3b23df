-- One row per curve and descriptive attribute.
SELECT curve_id, vendor, curve_name, 'unit' AS attribute, unit AS value FROM curves
UNION ALL SELECT curve_id, vendor, curve_name, 'commodity', commodity FROM curves
UNION ALL SELECT curve_id, vendor, curve_name, 'country', country FROM curves
UNION ALL SELECT curve_id, vendor, curve_name, 'region', region FROM curves
UNION ALL SELECT curve_id, vendor, curve_name, 'time_zone', time_zone FROM curves
