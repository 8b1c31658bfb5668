-- Each trip with the last reading of the three hours up to its pickup.
WITH readings AS (
    SELECT DISTINCT ON (date_insertion) id AS weather_id, date_insertion, description_temps,
        temperature, precipitations_1h_mm_per_h
    FROM weather_history
    WHERE temperature IS NOT NULL
    ORDER BY date_insertion, id DESC
),
trips AS (SELECT DISTINCT trip_id, tpep_pickup_datetime FROM taxi_trips),
matched AS MATERIALIZED (
    SELECT * FROM trips ASOF JOIN readings ON tpep_pickup_datetime >= date_insertion
)
SELECT * FROM trips
LEFT JOIN (SELECT * FROM matched WHERE date_insertion >= tpep_pickup_datetime - INTERVAL 3 HOUR)
    USING (trip_id, tpep_pickup_datetime)
