-- One row per null in a column that the marts need.
SELECT 'taxi_trips' AS table_name, column_name, trip_id AS row_id
FROM (SELECT trip_id, COLUMNS(* EXCLUDE (trip_id)) IS NULL FROM taxi_trips)
UNPIVOT (is_missing FOR column_name IN (
    tpep_pickup_datetime, tpep_dropoff_datetime, trip_distance, pickup_location_id,
    fare_amount, tip_amount
))
WHERE is_missing
UNION ALL SELECT 'customer_data', 'customer_id', trip_id
    FROM customer_data WHERE customer_id IS NULL
UNION ALL SELECT 'customer_data', 'total_spent', trip_id
    FROM customer_data WHERE total_spent IS NULL
UNION ALL SELECT 'weather_history', 'description_temps', id
    FROM weather_history WHERE description_temps IS NULL
UNION ALL SELECT 'weather_history', 'heure_lever_soleil', id
    FROM weather_history WHERE heure_lever_soleil IS NULL
