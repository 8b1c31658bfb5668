-- Pauses of over an hour between readings, with the trips begun in them.
WITH gaps AS (
    SELECT lag(date_insertion) OVER (ORDER BY date_insertion) AS gap_start,
        date_insertion AS gap_end
    FROM weather_history
    WHERE temperature IS NOT NULL
    QUALIFY gap_end > gap_start + INTERVAL 1 HOUR
)
SELECT gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds,
    count(DISTINCT trip_id) AS trips
FROM gaps
LEFT JOIN taxi_trips ON tpep_pickup_datetime > gap_start AND tpep_pickup_datetime < gap_end
GROUP BY ALL
