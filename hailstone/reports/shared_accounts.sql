-- Customers with rides that overlap in time.
WITH rides AS (
    SELECT *, count(*) OVER (PARTITION BY customer_id) AS rides,
        max(dropoff) OVER (
            PARTITION BY customer_id ORDER BY pickup, trip_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS previous_end
    FROM ${reports/customer_trips}
    WHERE isfinite(fare_amount) AND fare_amount > 0 AND duration BETWEEN 60 AND 10800
)
SELECT customer_id, rides, count(*) AS overlapping_rides,
    sum(floor(epoch(least(dropoff, previous_end))) - floor(epoch(pickup)))::BIGINT
        AS overlap_seconds,
    min(pickup) AS first_overlap_at
FROM rides
WHERE pickup < previous_end
GROUP BY customer_id, rides
