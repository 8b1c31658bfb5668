-- Each zone's daily pickups against the weeks before.
WITH daily AS (
    SELECT pickup_location_id, pickup::DATE AS pickup_date, count(*) AS trips
    FROM ${ingest/distinct_trips}
    WHERE pickup IS NOT NULL AND pickup_location_id IS NOT NULL
    GROUP BY ALL
),
history AS (
    SELECT today.*, coalesce(earlier.trips, 0) AS then_trips
    FROM (SELECT *, unnest(range(29))::INT AS back FROM daily) AS today
    LEFT JOIN daily AS earlier ON earlier.pickup_location_id = today.pickup_location_id
        AND earlier.pickup_date = today.pickup_date - back
)
SELECT pickup_location_id, pickup_date, trips,
    max(then_trips) FILTER (back = 7) AS trips_week_before,
    avg(then_trips) FILTER (back < 7) AS avg_7_days,
    (trips - avg(then_trips) FILTER (back > 0))
        / nullif(stddev_pop(then_trips) FILTER (back > 0), 0) AS z_score,
    coalesce(round(z_score, 6) > 3, false) AS is_surge
FROM history
GROUP BY pickup_location_id, pickup_date, trips
