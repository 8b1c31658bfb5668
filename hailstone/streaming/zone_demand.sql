-- Pickups, revenue and late trips per zone and clock hour.
SELECT date_trunc('hour', pickup) AS hour_start, pickup_location_id, count(*) AS trips,
    coalesce(sum(total_amount), 0) AS revenue,
    count(*) FILTER (received_at > date_trunc('hour', pickup) + INTERVAL 3 HOUR) AS late_trips
FROM ${ingest/distinct_trips}
WHERE pickup IS NOT NULL
GROUP BY ALL
