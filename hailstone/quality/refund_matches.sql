-- Each refund with the charge that it cancels.
WITH numbered AS (
    SELECT trip_id, fare_amount, pickup, dropoff, pickup_location_id, dropoff_location_id,
        abs(fare_amount) AS size,
        row_number() OVER (
            PARTITION BY pickup, dropoff, pickup_location_id, dropoff_location_id, fare_amount
            ORDER BY trip_id
        ) AS nth
    FROM ${ingest/distinct_trips}
    WHERE isfinite(fare_amount)
)
SELECT refund.trip_id AS refund_trip_id, charge.trip_id AS charge_trip_id, refund.fare_amount
FROM (SELECT * FROM numbered WHERE fare_amount < 0) AS refund
LEFT JOIN (SELECT * FROM numbered WHERE fare_amount > 0) AS charge
    USING (pickup, dropoff, pickup_location_id, dropoff_location_id, size, nth)
