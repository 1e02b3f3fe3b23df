-- Model runs with Pascal-case column names.
SELECT run_id AS RunID, series_key AS SeriesKey, delivery_start_utc AS DeliveryStartUtc,
       file_creation_utc AS FileCreationUtc, updated_at, value_mw AS ValueMw
FROM model_runs
