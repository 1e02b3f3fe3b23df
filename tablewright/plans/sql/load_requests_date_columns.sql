-- Columns named *_date as UTC calendar dates.
SELECT request_id, curve_id, full_load, CAST(from_date AS DATE) AS from_date, CAST(to_date AS DATE) AS to_date,
       window_days, block_width_days, lookback, requested_at
FROM load_requests
