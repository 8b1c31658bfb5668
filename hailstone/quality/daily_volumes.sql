-- Each feed's rows per day up to the last of any feed, against the median of the 14 days before.
WITH arrivals (feed, day) AS (
    SELECT 'taxi_trips', received_at::DATE FROM taxi_trips
    UNION ALL SELECT 'trip_corrections', issued_at::DATE FROM trip_corrections
    UNION ALL SELECT 'customer_data', billed_at::DATE FROM customer_data
    UNION ALL SELECT 'weather_responses', fetched_at::DATE FROM weather_responses
    UNION ALL SELECT 'weather_files', landed_at::DATE FROM weather_files
    UNION ALL SELECT 'weather_history', date_insertion::DATE FROM weather_history
),
calendar AS (
    SELECT feed, unnest(generate_series(min(day), max(as_of), INTERVAL 1 DAY))::DATE AS arrival_date
    FROM arrivals, (SELECT max(day) AS as_of FROM arrivals)
    GROUP BY feed
),
counts AS (
    SELECT calendar.feed, arrival_date, count(day) AS row_count
    FROM calendar LEFT JOIN arrivals ON arrivals.feed = calendar.feed AND day = arrival_date
    GROUP BY ALL
)
SELECT *,
    median(row_count) OVER (
        PARTITION BY feed ORDER BY arrival_date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING
    ) AS usual_rows,
    CASE WHEN row_count = 0 THEN 'missing' WHEN row_count < usual_rows / 2 THEN 'low'
         WHEN row_count > usual_rows * 2 THEN 'high' ELSE 'ok' END AS status
FROM counts
