-- What each monthly file holds.
SELECT source_file, count(*) AS row_count, count(DISTINCT trip_id) AS trip_count,
    min(tpep_pickup_datetime) AS first_pickup, max(tpep_pickup_datetime) AS last_pickup,
    count(*) FILTER (date_trunc('month', tpep_pickup_datetime) <> date_trunc('month', received_at))
        AS off_month_rows
FROM taxi_trips
GROUP BY source_file
