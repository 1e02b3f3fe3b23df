-- The copy holds exactly the rows of the source table.
SELECT * FROM curve_points
