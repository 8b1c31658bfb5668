-- The fact table: one enriched row per trip.
SELECT trip_id, duration AS trip_duration, band AS distance_category, payment AS payment_type,
    tip_ratio AS tip_percentage, hour(pickup)::INT AS pickup_hour,
    (dayofweek(pickup) + 1)::INT AS pickup_dayofweek, pickup_location_id, zone_name
FROM ${ingest/distinct_trips}
LEFT JOIN zones ON zone_id = pickup_location_id
