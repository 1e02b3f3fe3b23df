-- Catalogue with the mapping groups applied in turn, each seeing the previous one's output.
WITH u AS (SELECT curve_id, vendor, curve_name, curve_type, frequency, CASE WHEN unit = '€/MWh' THEN 'EUR/MWh' WHEN unit = 'eur/mwh' THEN 'EUR/MWh' WHEN unit = 'EUR/MWh ' THEN 'EUR/MWh'
            WHEN unit = 'mw' THEN 'MW' WHEN unit = 'MWh/h' THEN 'MW' WHEN unit = 'degC' THEN '°C' WHEN unit = 'GWh' THEN 'GWh'
            WHEN lower(trim(unit)) = 'eur/mwh' THEN 'EUR/MWh' WHEN unit LIKE '% MW' THEN 'MW' ELSE unit END AS unit, commodity, country, region, time_zone, description, created_at, created_by, updated_at, updated_by, table_id FROM curves),
c AS (SELECT curve_id, vendor, curve_name, curve_type, frequency, unit, CASE WHEN commodity = 'Power' THEN 'POWER' WHEN commodity = 'power' THEN 'POWER' WHEN commodity = 'NatGas' THEN 'GAS'
            WHEN commodity = 'Gas' THEN 'GAS' WHEN commodity = 'Oil' THEN 'OIL' WHEN commodity = 'Coal' THEN 'COAL'
            WHEN commodity = 'CO2' THEN 'EMISSIONS' WHEN commodity IN ('Weather', 'weather') THEN 'WEATHER' ELSE commodity END AS commodity, country, region, time_zone, description, created_at, created_by, updated_at, updated_by, table_id FROM u),
k AS (SELECT curve_id, vendor, curve_name, curve_type, frequency, unit, commodity, CASE WHEN country = 'Germany' THEN 'DE' WHEN country = ' Germany' THEN 'DE' WHEN country = 'de' THEN 'DE'
            WHEN country = 'France' THEN 'FR' WHEN country = 'Switzerland' THEN 'CH' WHEN country = 'Italy' THEN 'IT'
            WHEN country = 'Spain' THEN 'ES' WHEN country = 'Austria' THEN 'AT' WHEN country LIKE 'Ger%' THEN 'DE' ELSE country END AS country, region, time_zone, description, created_at, created_by, updated_at, updated_by, table_id FROM c),
r AS (SELECT curve_id, vendor, curve_name, curve_type, frequency, unit, commodity, country, CASE WHEN region = 'de-lu' THEN 'DE-LU' WHEN region LIKE 'IT-%' THEN 'IT' WHEN region = 'unassigned' THEN 'N/A' ELSE region END AS region, time_zone, description, created_at, created_by, updated_at, updated_by, table_id FROM k)
SELECT *, CASE WHEN country IN ('DE', 'FR', 'AT') THEN 'CWE' WHEN country = 'CH' OR region = 'IT' THEN 'ALPINE'
            WHEN country = 'ES' THEN 'IBERIA' WHEN country IS NOT NULL THEN 'OTHER' END AS market_area, CASE WHEN unit = 'EUR/MWh' THEN 'Y' WHEN unit IS NOT NULL THEN 'N' END AS price_flag FROM r
