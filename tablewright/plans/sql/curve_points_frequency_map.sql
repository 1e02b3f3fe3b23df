-- Frequency codes translated through the fixed lookup; unknown codes pass through.
SELECT *, CASE frequency WHEN 'h' THEN 'H' WHEN 'd' THEN 'D' WHEN '15min' THEN '15MIN'
                         WHEN 'hourly' THEN 'H' WHEN 'daily' THEN 'D' ELSE frequency END AS frequency_code
FROM curve_points
