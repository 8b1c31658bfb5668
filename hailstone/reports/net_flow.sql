-- Arrivals against departures per zone and clock hour.
WITH trips AS ${ingest/distinct_trips},
ends (zone_id, hour_start, flow) AS (
    SELECT pickup_location_id, date_trunc('hour', pickup), -1 FROM trips
    UNION ALL SELECT dropoff_location_id, date_trunc('hour', dropoff), 1 FROM trips
)
SELECT zone_id, hour_start, count(*) FILTER (flow < 0) AS departures,
    count(*) FILTER (flow > 0) AS arrivals, sum(flow)::BIGINT AS net_flow,
    (sum(sum(flow)) OVER (PARTITION BY zone_id, hour_start::DATE ORDER BY hour_start))::BIGINT
        AS day_balance
FROM ends
WHERE zone_id IS NOT NULL AND hour_start IS NOT NULL
GROUP BY zone_id, hour_start
