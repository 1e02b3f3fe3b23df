-- Curve points joined to the catalogue by exact curve name.
SELECT p.*, c.curve_id, c.vendor, c.commodity, c.country
FROM curve_points p JOIN curves c ON p.curve_name = c.curve_name
