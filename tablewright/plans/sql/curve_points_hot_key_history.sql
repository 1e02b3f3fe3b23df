-- All revisions at once; of those at one time the greatest id counts.
WITH counting AS (
  SELECT *, row_number() OVER (PARTITION BY curve_name, tag, issued_at, delivery_start, updated_at ORDER BY revision_id DESC) AS n
  FROM point_revisions
), marked AS (
  SELECT *, lag(value) OVER w AS before, row_number() OVER w AS place
  FROM counting WHERE n = 1 WINDOW w AS (PARTITION BY curve_name, tag, issued_at, delivery_start ORDER BY updated_at)
), opened AS (
  SELECT *, lead(updated_at) OVER (PARTITION BY curve_name, tag, issued_at, delivery_start ORDER BY updated_at) AS valid_to
  FROM marked WHERE place = 1 OR value IS DISTINCT FROM before
)
SELECT curve_name, tag, issued_at, delivery_start, value, updated_at AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM opened
