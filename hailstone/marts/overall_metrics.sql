-- One row of figures over all trips.
SELECT count(*) AS total_trips, avg(duration) AS avg_trip_duration,
    sum(tip_ratio) AS total_tip_percentage, avg(tip_ratio) AS avg_tip_percentage,
    count(DISTINCT zone_name) AS distinct_zones,
    count(DISTINCT pickup_location_id) AS distinct_pickup_locations
FROM ${ingest/distinct_trips}
LEFT JOIN zones ON zone_id = pickup_location_id
