-- The three busiest pickup zones of every clock hour.
WITH counts AS (
    SELECT date_trunc('hour', pickup) AS hour_start, pickup_location_id, count(*) AS trips
    FROM ${ingest/distinct_trips}
    WHERE pickup IS NOT NULL AND pickup_location_id IS NOT NULL
    GROUP BY ALL
)
SELECT hour_start,
    row_number() OVER (PARTITION BY hour_start ORDER BY trips DESC, pickup_location_id)::INT
        AS place,
    pickup_location_id, zone_name, trips, trips / sum(trips) OVER (PARTITION BY hour_start) AS share
FROM counts
LEFT JOIN zones ON zone_id = pickup_location_id
QUALIFY place <= 3
