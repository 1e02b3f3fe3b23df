-- Catalogue with the market area of the lowest matching active enrichment rule.
SELECT *, CASE WHEN country IN ('DE', 'FR', 'AT') THEN 'CWE' WHEN country = 'CH' OR region = 'IT' THEN 'ALPINE'
            WHEN country = 'ES' THEN 'IBERIA' WHEN country IS NOT NULL THEN 'OTHER' END AS market_area FROM curves
