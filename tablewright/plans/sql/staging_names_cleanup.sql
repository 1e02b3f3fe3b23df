-- Model runs with their columns already clean (names unchanged).
SELECT run_id, series_key, delivery_start_utc, file_creation_utc, updated_at, value_mw FROM model_runs
