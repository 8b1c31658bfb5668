-- Trips whose fare lies far outside their route's quartiles.
WITH fares AS (
    SELECT DISTINCT trip_id, pickup_location_id, dropoff_location_id,
        TRY_CAST(round(fare_amount * 100) AS BIGINT) AS fare_cents
    FROM taxi_trips
    WHERE isfinite(fare_amount) AND fare_amount > 0
),
quartiles AS (
    SELECT pickup_location_id, dropoff_location_id,
        list(fare_cents ORDER BY fare_cents)[(count(*) + 3) // 4] AS q1_cents,
        list(fare_cents ORDER BY fare_cents)[(3 * count(*) + 3) // 4] AS q3_cents
    FROM fares
    GROUP BY 1, 2
    HAVING count(*) >= 10
)
SELECT *,
    CASE WHEN fare_cents > q3_cents + 3 * (q3_cents - q1_cents) THEN 'high'
         WHEN fare_cents < q1_cents - 3 * (q3_cents - q1_cents) THEN 'low' END AS side
FROM fares JOIN quartiles USING (pickup_location_id, dropoff_location_id)
WHERE side IS NOT NULL
