-- Enabled rules of market_curves.curve_points (names trimmed, case ignored).
SELECT rule_id, rule_name, rule_sql,
       CASE WHEN lower(trim(criticality)) = 'error' THEN 'error' ELSE 'warn' END AS severity
FROM quality_rules
WHERE lower(trim(schema_name)) = 'market_curves' AND lower(trim(table_name)) = 'curve_points' AND coalesce(enabled, FALSE)
