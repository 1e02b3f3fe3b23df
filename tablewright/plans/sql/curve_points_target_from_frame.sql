-- An empty table with the points columns and the delivery date.
SELECT *, CAST(delivery_start AS DATE) AS delivery_date FROM curve_points WHERE FALSE
