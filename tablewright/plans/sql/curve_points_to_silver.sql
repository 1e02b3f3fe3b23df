-- The enabled curve-point rules: errors delivery_not_null, issued_before_delivery; the rest warnings.
WITH f AS (SELECT *, coalesce(delivery_start IS NOT NULL, FALSE) AS p100,
         coalesce(value IS NOT NULL, FALSE) AS p200,
         coalesce(value BETWEEN -3000 AND 20000, FALSE) AS p300,
         coalesce(frequency IN ('H', 'D', '15MIN'), FALSE) AS p400,
         coalesce(issued_at IS NULL OR issued_at <= delivery_start, FALSE) AS p500,
         coalesce(count(*) OVER (PARTITION BY curve_name, tag, issued_at, delivery_start, updated_at) = 1, FALSE) AS p700,
         coalesce(value > 0, FALSE) AS p1300 FROM curve_points),
g AS (SELECT curve_name, tag, issued_at, delivery_start, frequency, value, unit, updated_at, ingested_at, source_file FROM f WHERE p100 AND p500),
l AS (SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY curve_name, tag, issued_at, delivery_start
      ORDER BY updated_at DESC NULLS LAST, ingested_at DESC NULLS LAST, source_file DESC NULLS LAST,
               value DESC NULLS LAST, frequency DESC NULLS LAST, unit DESC NULLS LAST) AS rn
    FROM g) WHERE rn = 1)
SELECT curve_name, tag, issued_at, delivery_start, upper(trim(frequency)) AS frequency, value, CASE WHEN unit = '€/MWh' THEN 'EUR/MWh' WHEN unit = 'eur/mwh' THEN 'EUR/MWh' WHEN unit = 'EUR/MWh ' THEN 'EUR/MWh'
            WHEN unit = 'mw' THEN 'MW' WHEN unit = 'MWh/h' THEN 'MW' WHEN unit = 'degC' THEN '°C' WHEN unit = 'GWh' THEN 'GWh'
            WHEN lower(trim(unit)) = 'eur/mwh' THEN 'EUR/MWh' WHEN unit LIKE '% MW' THEN 'MW' ELSE unit END AS unit,
       updated_at, source_file
FROM l
