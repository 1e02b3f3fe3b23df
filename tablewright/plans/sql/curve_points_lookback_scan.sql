-- Points delivered at or after the latest delivery minus 48 hours.
SELECT * FROM curve_points
WHERE delivery_start >= (SELECT max(delivery_start) FROM curve_points) - INTERVAL 48 HOUR
