-- The export read back holds exactly the rows of the table.
SELECT * FROM curve_points
