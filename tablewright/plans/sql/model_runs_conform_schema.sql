-- Model runs cast to the declared schema.
SELECT run_id, series_key, CAST(delivery_start_utc AS TIMESTAMP) AS delivery_start_utc,
       TRY_CAST(value_mw AS DECIMAL(18,4)) AS value_mw
FROM model_runs
