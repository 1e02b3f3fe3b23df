-- Distinct (curve, frequency) pairs.
SELECT DISTINCT curve_name, frequency FROM curve_points
