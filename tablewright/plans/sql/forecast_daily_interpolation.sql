-- Daily forecast series on a full daily grid with time-weighted linear interpolation.
WITH l AS (SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY curve_name, tag, issued_at, delivery_start
      ORDER BY updated_at DESC NULLS LAST, ingested_at DESC NULLS LAST, source_file DESC NULLS LAST,
               value DESC NULLS LAST, frequency DESC NULLS LAST, unit DESC NULLS LAST) AS rn
    FROM curve_points) WHERE rn = 1),
d AS (SELECT curve_name, tag, issued_at, delivery_start, value FROM l WHERE frequency = 'D' AND delivery_start IS NOT NULL),
b AS (SELECT curve_name, tag, issued_at, min(delivery_start) AS f, max(delivery_start) AS t FROM d GROUP BY ALL),
g AS (SELECT curve_name, tag, issued_at, unnest(generate_series(f, t, INTERVAL 1 DAY)) AS delivery_start FROM b),
a AS (
  SELECT coalesce(g.curve_name, d.curve_name) AS curve_name, coalesce(g.tag, d.tag) AS tag,
         coalesce(g.issued_at, d.issued_at) AS issued_at, coalesce(g.delivery_start, d.delivery_start) AS delivery_start,
         g.delivery_start IS NOT NULL AS on_grid, d.value
  FROM g FULL OUTER JOIN d ON g.curve_name = d.curve_name AND g.tag IS NOT DISTINCT FROM d.tag
   AND g.issued_at IS NOT DISTINCT FROM d.issued_at AND g.delivery_start = d.delivery_start
), n AS (
  SELECT *,
    last_value(CASE WHEN value IS NOT NULL THEN epoch(delivery_start) END IGNORE NULLS) OVER w_back AS t0,
    last_value(value IGNORE NULLS) OVER w_back AS v0,
    first_value(CASE WHEN value IS NOT NULL THEN epoch(delivery_start) END IGNORE NULLS) OVER w_fwd AS t1,
    first_value(CASE WHEN value IS NOT NULL THEN value END IGNORE NULLS) OVER w_fwd AS v1
  FROM a
  WINDOW w_back AS (PARTITION BY curve_name, tag, issued_at ORDER BY delivery_start ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         w_fwd AS (PARTITION BY curve_name, tag, issued_at ORDER BY delivery_start ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
SELECT curve_name, tag, issued_at, delivery_start, 'D' AS frequency, value,
       CASE WHEN value IS NOT NULL THEN value
            WHEN t0 IS NOT NULL AND t1 IS NOT NULL THEN
              CASE WHEN t1 = t0 THEN v0 ELSE v0 + (v1 - v0) * (epoch(delivery_start) - t0) / (t1 - t0) END END
         AS interpolated_value
FROM n WHERE on_grid
