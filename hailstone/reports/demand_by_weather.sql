-- Trips by hour of the day and the weather of their clock hour.
WITH votes AS (
    SELECT date_trunc('hour', date_insertion) AS hour_start,
        trim(lower(nfc_normalize(description_temps)), ' ') AS description, count(*) AS n
    FROM weather_history
    WHERE description <> ''
    GROUP BY ALL
),
weather AS (SELECT DISTINCT ON (hour_start) * FROM votes ORDER BY hour_start, n DESC, description)
SELECT hour(pickup)::INT AS pickup_hour, description AS description_temps,
    count(*) AS number_of_trips, count(DISTINCT date_trunc('hour', pickup)) AS clock_hours,
    avg(duration) AS avg_trip_duration, avg(tip_ratio) AS avg_tip_percentage
FROM ${ingest/distinct_trips}
LEFT JOIN weather ON hour_start = date_trunc('hour', pickup)
WHERE pickup IS NOT NULL
GROUP BY ALL
