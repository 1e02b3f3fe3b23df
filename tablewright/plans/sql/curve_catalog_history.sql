-- Type-2 history of the catalogue after the whole feed (one reduced change per key and day of effect).
WITH red AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY vendor, curve_name, valid_from
      ORDER BY updated_at DESC NULLS LAST, curve_type DESC NULLS LAST, frequency DESC NULLS LAST, unit DESC NULLS LAST, commodity DESC NULLS LAST, country DESC NULLS LAST, region DESC NULLS LAST, time_zone DESC NULLS LAST, description DESC NULLS LAST) AS rn
    FROM curve_feed) WHERE rn = 1
), seq AS (
  SELECT vendor, curve_name, curve_type, frequency, unit, commodity, country, region, time_zone, description, CAST(NULL AS TIMESTAMPTZ) AS valid_from, 0 AS src FROM curves
  UNION ALL
  SELECT vendor, curve_name, curve_type, frequency, unit, commodity, country, region, time_zone, description, valid_from, 1 FROM red
), o AS (
  SELECT *, lag(curve_type) OVER w AS p_curve_type, lag(frequency) OVER w AS p_frequency, lag(unit) OVER w AS p_unit, lag(commodity) OVER w AS p_commodity, lag(country) OVER w AS p_country, lag(region) OVER w AS p_region, lag(time_zone) OVER w AS p_time_zone, lag(description) OVER w AS p_description, row_number() OVER w AS pos
  FROM seq WINDOW w AS (PARTITION BY vendor, curve_name ORDER BY valid_from ASC NULLS FIRST, src)
), kept AS (
  SELECT * FROM o WHERE pos = 1 OR NOT (p_curve_type IS NOT DISTINCT FROM curve_type AND p_frequency IS NOT DISTINCT FROM frequency AND p_unit IS NOT DISTINCT FROM unit AND p_commodity IS NOT DISTINCT FROM commodity AND p_country IS NOT DISTINCT FROM country AND p_region IS NOT DISTINCT FROM region AND p_time_zone IS NOT DISTINCT FROM time_zone AND p_description IS NOT DISTINCT FROM description)
)
SELECT vendor, curve_name, curve_type, frequency, unit, commodity, country, region, time_zone, description, valid_from,
       lead(valid_from) OVER w2 AS valid_to,
       row_number() OVER (PARTITION BY vendor, curve_name ORDER BY valid_from DESC NULLS LAST, src DESC) = 1 AS is_current
FROM kept WINDOW w2 AS (PARTITION BY vendor, curve_name ORDER BY valid_from ASC NULLS FIRST, src)
