-- Hourly weather figures, carried over outages of up to six hours.
WITH usable AS (
    SELECT *, date_trunc('hour', date_insertion) AS measured_hour,
        count(description_temps) OVER (PARTITION BY measured_hour, description_temps) AS votes
    FROM weather_history
    WHERE isfinite(temperature)
),
measured AS (
    SELECT measured_hour, count(*) AS readings, median(temperature) AS temperature,
        avg(precipitations_1h_mm_per_h) AS precipitation,
        first(description_temps ORDER BY votes DESC, description_temps) AS description_temps
    FROM usable
    GROUP BY measured_hour
),
hours AS (SELECT DISTINCT measured_hour + to_hours(unnest(range(7))) AS hour_start FROM measured)
SELECT hour_start, if(hour_start = measured_hour, readings, 0) AS readings, temperature,
    precipitation, description_temps,
    date_diff('hour', measured_hour, hour_start)::INT AS hours_stale
FROM hours ASOF JOIN measured ON hour_start >= measured_hour
