-- Each trip with its bills of the hour after dropoff, or without any.
SELECT trip.trip_id, tpep_dropoff_datetime, bill.trip_id IS NOT NULL AS is_matched,
    customer_id, total_spent, billed_at
FROM ${ingest/distinct_trips} AS trip
LEFT JOIN (SELECT DISTINCT * FROM customer_data) AS bill
    ON bill.trip_id = trip.trip_id AND billed_at BETWEEN dropoff AND dropoff + INTERVAL 1 HOUR
