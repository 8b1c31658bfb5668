-- How long after their dropoff each day's records arrived.
WITH lags AS (
    SELECT dropoff::DATE AS dropoff_date,
        date_diff('second', date_trunc('second', dropoff), date_trunc('second', received_at)) AS lag
    FROM ${ingest/distinct_trips}
    WHERE dropoff IS NOT NULL
)
SELECT dropoff_date, count(*) AS trips,
    count(*) FILTER (lag < 0) AS early_trips,
    count(*) FILTER (lag > 3600) AS late_trips,
    list(lag ORDER BY lag)[(trips + 1) // 2] AS median_lag_seconds,
    list(lag ORDER BY lag)[(99 * trips + 99) // 100] AS p99_lag_seconds,
    max(lag) AS max_lag_seconds
FROM lags
GROUP BY dropoff_date
