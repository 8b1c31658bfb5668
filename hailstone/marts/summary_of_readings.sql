-- The hourly summary with both joins carried out, for the `readings` of the including file.
SELECT met.pickup_hour, described.description_temps, count(*) AS number_of_trips,
    avg(duration) AS avg_trip_duration, avg(tip_ratio) AS avg_tip_percentage
FROM ${ingest/distinct_trips}
JOIN readings AS met ON met.pickup_hour = hour(pickup)
JOIN readings AS described ON described.pickup_hour = hour(pickup)
GROUP BY ALL
