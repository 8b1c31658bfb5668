-- Nulls, range and mean of each measure per monthly file.
SELECT source_file, column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
    count(*) FILTER (NOT isfinite(value)) AS non_finite_count,
    count(DISTINCT value) FILTER (isfinite(value)) AS distinct_count,
    min(value) FILTER (isfinite(value)) AS min_value,
    max(value) FILTER (isfinite(value)) AS max_value,
    avg(value) FILTER (isfinite(value)) AS mean_value
FROM taxi_trips UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    passenger_count, trip_distance, payment_type, fare_amount,
    extra, tip_amount, tolls_amount, total_amount
))
GROUP BY ALL
