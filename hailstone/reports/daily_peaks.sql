-- The most trips under way at once on each day.
WITH pieces AS (
    SELECT day, greatest(pickup, day) AS since, least(dropoff, day + INTERVAL 1 DAY) AS until
    FROM (
        SELECT *, unnest(range(pickup::DATE::TIMESTAMP, dropoff, INTERVAL 1 DAY)) AS day
        FROM ${ingest/distinct_trips}
        WHERE dropoff > pickup
    )
),
changes (day, instant, change) AS (
    SELECT day, since, 1 FROM pieces UNION ALL SELECT day, until, -1 FROM pieces
),
peaks AS (
    SELECT DISTINCT ON (day) day, instant,
        sum(change) OVER (PARTITION BY day ORDER BY instant) AS level
    FROM changes
    ORDER BY day, level DESC, instant
)
SELECT day::DATE AS trip_date, level::BIGINT AS peak_trips, instant AS peak_at,
    sum(epoch_us(until) - epoch_us(since)) / 3600e6 AS occupied_hours
FROM peaks JOIN pieces USING (day)
GROUP BY ALL
