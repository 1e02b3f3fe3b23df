-- Non-null values, with the UTC delivery date, value renamed price, without the file column.
SELECT curve_name, tag, issued_at, delivery_start, frequency, value AS price, unit, updated_at, ingested_at,
       CAST(delivery_start AS DATE) AS delivery_date
FROM curve_points WHERE value IS NOT NULL
