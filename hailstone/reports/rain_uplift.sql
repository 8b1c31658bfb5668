-- Each zone's pickups per wet hour over its pickups per dry hour.
WITH hours AS ${reports/gauged_hours}
SELECT zone_id,
    (SELECT count(*) FROM hours WHERE is_wet) AS wet_hours,
    (SELECT count(*) FROM hours WHERE NOT is_wet) AS dry_hours,
    count(*) FILTER (is_wet) AS wet_trips,
    count(*) FILTER (NOT is_wet) AS dry_trips,
    wet_trips / nullif(dry_trips, 0)
        * (SELECT count(*) FILTER (NOT is_wet) / nullif(count(*) FILTER (is_wet), 0) FROM hours)
        AS uplift
FROM zones
LEFT JOIN ${ingest/distinct_trips} ON pickup_location_id = zone_id
LEFT JOIN hours ON hour_start = date_trunc('hour', pickup)
GROUP BY zone_id
