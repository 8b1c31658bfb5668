-- Each trip as its last correction left it.
SELECT trip_id, correction_id, tpep_pickup_datetime, tpep_dropoff_datetime, pickup_location_id,
    payment_type, fare_amount, tip_amount, total_amount
FROM ${ingest/corrected_trips}
