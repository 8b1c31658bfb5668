-- Each hour's temperature from the most trusted feed that has one.
WITH readings (rank, feed, time, temperature) AS (
    SELECT 1, 'weather_history', date_insertion, temperature FROM weather_history
    UNION ALL
    SELECT 2, 'weather_responses',
        if(observed_epoch BETWEEN 0 AND 253402300799,
           make_timestamp(observed_epoch * 1000000) - INTERVAL 5 HOUR, fetched_at),
        temperature
    FROM ${ingest/flattened_responses} WHERE reason IS NULL
    UNION ALL
    SELECT 3, 'weather_files', landed_at, temperature FROM ${sources/landed_readings}
),
medians AS (
    SELECT date_trunc('hour', time) AS hour_start, rank, feed, count(*) AS readings,
        median(if(temperature > 150, round_even((temperature - 273.15) * 100, 0) / 100, temperature))
            AS temperature
    FROM readings
    WHERE isfinite(temperature)
    GROUP BY ALL
)
SELECT hour_start, feed, readings, temperature, count(*) OVER hour AS feeds_present,
    max(temperature) OVER hour - min(temperature) OVER hour AS disagreement
FROM medians
WINDOW hour AS (PARTITION BY hour_start)
QUALIFY rank = min(rank) OVER hour
