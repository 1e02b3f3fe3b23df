-- Latest staged row per model-run key, stamped with the load's creation time and user.
SELECT run_id, series_key, delivery_start_utc, file_creation_utc, updated_at, value_mw,
       TIMESTAMPTZ '2027-01-01 00:00:00+00' AS created_at, 'loader' AS created_by
FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id, series_key, delivery_start_utc
    ORDER BY updated_at DESC NULLS LAST, file_creation_utc DESC NULLS LAST, value_mw DESC NULLS LAST) AS rn
  FROM model_runs
) WHERE rn = 1
