-- The trips that break a rule, with all the rules that they break.
SELECT trip_id, source_file, concat_ws(',',
    CASE WHEN pickup IS NULL OR dropoff IS NULL THEN 'missing_time' END,
    CASE WHEN dropoff < pickup THEN 'negative_duration' END,
    CASE WHEN coalesce(isnan(trip_distance) OR trip_distance < 0, true) THEN 'bad_distance' END,
    CASE WHEN coalesce(isnan(fare_amount) OR fare_amount <= 0, true) THEN 'bad_fare' END,
    CASE WHEN zone_id IS NULL THEN 'unknown_zone' END
) AS reasons
FROM ${ingest/distinct_trips}
LEFT JOIN zones ON zone_id = pickup_location_id
WHERE reasons <> ''
