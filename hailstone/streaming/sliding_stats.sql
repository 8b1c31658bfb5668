-- Weather figures over three-hour windows that advance hourly.
SELECT date_trunc('hour', landed_at) - to_hours(back) AS window_start, count(*) AS readings,
    min(temperature) AS min_temperature, max(temperature) AS max_temperature,
    avg(temperature) AS avg_temperature, max(rafales_vent_m_per_sec) AS max_gust,
    count(*) FILTER (precipitations_1h_mm_per_h > 0) AS wet_readings
FROM (SELECT *, unnest([0, 1, 2]) AS back FROM ${sources/landed_readings})
WHERE temperature IS NOT NULL
GROUP BY ALL
