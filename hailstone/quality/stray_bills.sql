-- Bills of unknown trips, with the unbilled trips that fit them.
WITH stray AS (SELECT DISTINCT * FROM customer_data ANTI JOIN taxi_trips USING (trip_id)),
unbilled AS (SELECT * FROM ${ingest/distinct_trips} ANTI JOIN customer_data USING (trip_id))
SELECT stray.*, count(unbilled.trip_id) AS candidates,
    if(count(unbilled.trip_id) = 1, min(unbilled.trip_id), NULL) AS likely_trip_id
FROM stray
LEFT JOIN unbilled
    ON TRY_CAST(round(total_amount * 100) AS BIGINT) = TRY_CAST(round(total_spent * 100) AS BIGINT)
    AND stray.passenger_count IS NOT DISTINCT FROM unbilled.passenger_count
    AND billed_at BETWEEN dropoff AND dropoff + INTERVAL 1 HOUR
GROUP BY ALL
