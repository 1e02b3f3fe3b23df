WITH latest AS (
  SELECT *, regexp_extract(series_key, '\.(p10|p50|p90)$', 1) AS q,
    row_number() OVER (PARTITION BY run_id, series_key, delivery_start_utc
      ORDER BY updated_at DESC NULLS LAST, file_creation_utc DESC, value_mw DESC NULLS LAST) AS n
  FROM model_runs WHERE regexp_matches(series_key, '\.(p10|p50|p90)$')
)
SELECT run_id, left(series_key, length(series_key) - 4) AS series, delivery_start_utc,
  max(value_mw) FILTER (q = 'p10') AS p10, max(value_mw) FILTER (q = 'p50') AS p50, max(value_mw) FILTER (q = 'p90') AS p90
FROM latest WHERE n = 1 GROUP BY ALL
