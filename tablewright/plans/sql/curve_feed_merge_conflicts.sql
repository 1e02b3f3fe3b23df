SELECT f.vendor, f.curve_name, count(*) AS feed_rows, count(DISTINCT f) AS distinct_rows,
  bool_or(EXISTS (SELECT 1 FROM curves c WHERE c.vendor IS NOT DISTINCT FROM f.vendor AND c.curve_name = f.curve_name)) AS in_catalogue
FROM curve_feed f GROUP BY ALL HAVING count(*) > 1
