-- Each spell of rain with the trips that overlap it.
WITH wet AS (
    SELECT *, hour_start - to_hours(row_number() OVER (ORDER BY hour_start)) AS spell
    FROM ${reports/gauged_hours}
    WHERE is_wet
),
spells AS (
    SELECT min(hour_start) AS spell_start, max(hour_start) + INTERVAL 1 HOUR AS spell_end,
        count(*) AS wet_hours, max(peak) AS peak_precipitation
    FROM wet
    GROUP BY spell
)
SELECT spells.*, count(trip_id) AS trips, coalesce(sum(total_amount), 0) AS revenue
FROM spells
LEFT JOIN (SELECT * FROM ${ingest/distinct_trips} WHERE dropoff > pickup)
    ON pickup < spell_end AND dropoff > spell_start
GROUP BY ALL
