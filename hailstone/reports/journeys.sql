-- Each customer's rides, chained while no stop exceeds an hour.
WITH legs AS (
    SELECT *, coalesce(pickup > max(dropoff) OVER earlier + INTERVAL 1 HOUR, true)::INT AS starts
    FROM ${reports/customer_trips}
    WHERE isfinite(fare_amount) AND fare_amount > 0 AND dropoff >= pickup
    WINDOW earlier AS (
        PARTITION BY customer_id ORDER BY pickup, trip_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
),
numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY customer_id ORDER BY pickup, trip_id) AS journey
    FROM legs
)
SELECT customer_id, journey::BIGINT AS journey_no, min(pickup) AS started_at,
    max(dropoff) AS ended_at, count(*) AS legs,
    first(pickup_location_id ORDER BY pickup, trip_id) AS from_location_id,
    last(dropoff_location_id ORDER BY pickup, trip_id) AS to_location_id
FROM numbered
GROUP BY ALL
