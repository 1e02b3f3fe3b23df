-- Feed records passing the feed's error rule (name_present), merged into the catalogue with change detection.
WITH src AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY vendor, curve_name
      ORDER BY valid_from DESC NULLS LAST, updated_at DESC NULLS LAST, unit DESC NULLS LAST,
               commodity DESC NULLS LAST, country DESC NULLS LAST, region DESC NULLS LAST,
               time_zone DESC NULLS LAST, description DESC NULLS LAST) AS rn
    FROM curve_feed WHERE coalesce(curve_name IS NOT NULL AND trim(curve_name) <> '', FALSE)
  ) WHERE rn = 1
),
j AS (
  SELECT t.curve_id, t.vendor AS t_vendor, t.curve_name AS t_curve_name, s.vendor AS s_vendor, s.curve_name AS s_curve_name,
         t.curve_type AS t_curve_type, t.frequency AS t_frequency, t.unit AS t_unit, t.commodity AS t_commodity, t.country AS t_country, t.region AS t_region, t.time_zone AS t_time_zone, t.description AS t_description, s.curve_type AS s_curve_type, s.frequency AS s_frequency, s.unit AS s_unit, s.commodity AS s_commodity, s.country AS s_country, s.region AS s_region, s.time_zone AS s_time_zone, s.description AS s_description,
         t.created_at, t.created_by, t.updated_at AS t_updated_at, t.updated_by AS t_updated_by, t.table_id,
         s.updated_at AS s_updated_at, s.updated_by AS s_updated_by,
         CASE WHEN s.curve_name IS NULL THEN 'kept' WHEN t.curve_name IS NULL THEN 'inserted'
              WHEN (t.curve_type IS DISTINCT FROM s.curve_type OR t.frequency IS DISTINCT FROM s.frequency OR t.unit IS DISTINCT FROM s.unit OR t.commodity IS DISTINCT FROM s.commodity OR t.country IS DISTINCT FROM s.country OR t.region IS DISTINCT FROM s.region OR t.time_zone IS DISTINCT FROM s.time_zone OR t.description IS DISTINCT FROM s.description) THEN 'updated' ELSE 'unchanged' END AS a
  FROM curves t FULL OUTER JOIN src s ON t.vendor IS NOT DISTINCT FROM s.vendor AND t.curve_name = s.curve_name
)
SELECT CASE WHEN a = 'inserted' THEN NULL ELSE curve_id END AS curve_id,
       CASE WHEN a = 'inserted' THEN s_vendor ELSE t_vendor END AS vendor,
       CASE WHEN a = 'inserted' THEN s_curve_name ELSE t_curve_name END AS curve_name,
       CASE WHEN a IN ('inserted', 'updated') THEN s_curve_type ELSE t_curve_type END AS curve_type,
       CASE WHEN a IN ('inserted', 'updated') THEN s_frequency ELSE t_frequency END AS frequency,
       CASE WHEN a IN ('inserted', 'updated') THEN s_unit ELSE t_unit END AS unit,
       CASE WHEN a IN ('inserted', 'updated') THEN s_commodity ELSE t_commodity END AS commodity,
       CASE WHEN a IN ('inserted', 'updated') THEN s_country ELSE t_country END AS country,
       CASE WHEN a IN ('inserted', 'updated') THEN s_region ELSE t_region END AS region,
       CASE WHEN a IN ('inserted', 'updated') THEN s_time_zone ELSE t_time_zone END AS time_zone,
       CASE WHEN a IN ('inserted', 'updated') THEN s_description ELSE t_description END AS description,
       CASE WHEN a = 'inserted' THEN TIMESTAMPTZ '2027-01-01 00:00:00+00' ELSE created_at END AS created_at,
       CASE WHEN a = 'inserted' THEN 'loader' ELSE created_by END AS created_by,
       CASE WHEN a IN ('inserted', 'updated') THEN coalesce(s_updated_at, TIMESTAMPTZ '2027-01-01 00:00:00+00')
            ELSE t_updated_at END AS updated_at,
       CASE WHEN a IN ('inserted', 'updated') THEN coalesce(s_updated_by, 'loader') ELSE t_updated_by END AS updated_by,
       CASE WHEN a = 'inserted' THEN NULL ELSE table_id END AS table_id,
       a AS _action
FROM j
