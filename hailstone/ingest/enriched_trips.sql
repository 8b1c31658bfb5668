-- Every raw row with its derived measures and labels.
SELECT raw.* REPLACE (payment AS payment_type), duration AS trip_duration,
    band AS distance_category, tip_ratio AS tip_percentage,
    hour(pickup)::INT AS pickup_hour, (dayofweek(pickup) + 1)::INT AS pickup_dayofweek
FROM taxi_trips AS raw
JOIN ${ingest/distinct_trips} AS derived ON derived.trip_id = raw.trip_id
