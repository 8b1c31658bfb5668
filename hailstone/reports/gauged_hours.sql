-- The clock hours with a precipitation reading, and whether they were wet.
SELECT date_trunc('hour', date_insertion) AS hour_start,
    avg((precipitations_1h_mm_per_h > 0)::INT) > 0.5 AS is_wet,
    max(precipitations_1h_mm_per_h) AS peak
FROM weather_history
WHERE isfinite(precipitations_1h_mm_per_h)
GROUP BY ALL
