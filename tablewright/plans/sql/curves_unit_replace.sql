-- Catalogue with units rewritten by the active unit rules (lowest rule id first).
SELECT curve_id, vendor, curve_name, curve_type, frequency, CASE WHEN unit = '€/MWh' THEN 'EUR/MWh' WHEN unit = 'eur/mwh' THEN 'EUR/MWh' WHEN unit = 'EUR/MWh ' THEN 'EUR/MWh'
            WHEN unit = 'mw' THEN 'MW' WHEN unit = 'MWh/h' THEN 'MW' WHEN unit = 'degC' THEN '°C' WHEN unit = 'GWh' THEN 'GWh'
            WHEN lower(trim(unit)) = 'eur/mwh' THEN 'EUR/MWh' WHEN unit LIKE '% MW' THEN 'MW' ELSE unit END AS unit, commodity, country, region, time_zone, description, created_at, created_by, updated_at, updated_by, table_id FROM curves
