-- Card-paid rows of the current and the archived trips, in one layout.
SELECT origin, trip_id, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
    pickup_location_id, dropoff_location_id, payment_type, fare_amount, tip_amount, total_amount
FROM (
    SELECT *, 'current' AS origin FROM taxi_trips
    UNION ALL BY NAME
    SELECT *, 'archive' AS origin,
        pulocationid AS pickup_location_id, dolocationid AS dropoff_location_id
    FROM trip_archive
)
WHERE tpep_pickup_datetime IS NOT NULL AND payment_type = 1
