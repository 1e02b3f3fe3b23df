-- The enabled curve-point rules: errors delivery_not_null, issued_before_delivery; the rest warnings.
WITH f AS (SELECT *, coalesce(delivery_start IS NOT NULL, FALSE) AS p100,
         coalesce(value IS NOT NULL, FALSE) AS p200,
         coalesce(value BETWEEN -3000 AND 20000, FALSE) AS p300,
         coalesce(frequency IN ('H', 'D', '15MIN'), FALSE) AS p400,
         coalesce(issued_at IS NULL OR issued_at <= delivery_start, FALSE) AS p500,
         coalesce(count(*) OVER (PARTITION BY curve_name, tag, issued_at, delivery_start, updated_at) = 1, FALSE) AS p700,
         coalesce(value > 0, FALSE) AS p1300 FROM curve_points),
m AS (SELECT 'delivery_not_null' AS name, count(*) FILTER (WHERE NOT p100) AS failing, count(*) AS total FROM f
UNION ALL SELECT 'value_not_null' AS name, count(*) FILTER (WHERE NOT p200) AS failing, count(*) AS total FROM f
UNION ALL SELECT 'value_in_range' AS name, count(*) FILTER (WHERE NOT p300) AS failing, count(*) AS total FROM f
UNION ALL SELECT 'known_frequency' AS name, count(*) FILTER (WHERE NOT p400) AS failing, count(*) AS total FROM f
UNION ALL SELECT 'issued_before_delivery' AS name, count(*) FILTER (WHERE NOT p500) AS failing, count(*) AS total FROM f
UNION ALL SELECT 'unique_version' AS name, count(*) FILTER (WHERE NOT p700) AS failing, count(*) AS total FROM f
UNION ALL SELECT 'gold_only' AS name, count(*) FILTER (WHERE NOT p1300) AS failing, count(*) AS total FROM f)
SELECT 'curve_points' AS "table", 'market_curves' AS "schema", name, total - failing AS passing_records,
       failing AS failing_records, total AS total_number_of_records, TIMESTAMPTZ '2027-01-01 00:00:00+00' AS "timestamp",
       '20270101_0000' AS evaluation, TIMESTAMPTZ '2027-01-01 00:00:00+00' AS created_at, 'loader' AS created_by,
       TIMESTAMPTZ '2027-01-01 00:00:00+00' AS updated_at, 'loader' AS updated_by
FROM m
