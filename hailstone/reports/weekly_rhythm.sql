-- Each zone's pickups by hour of the day and weekday.
SELECT zone_id, pickup_hour::INT AS pickup_hour, zone_name,
    count(*) FILTER (dayname(pickup) = 'Sunday') AS sunday,
    count(*) FILTER (dayname(pickup) = 'Monday') AS monday,
    count(*) FILTER (dayname(pickup) = 'Tuesday') AS tuesday,
    count(*) FILTER (dayname(pickup) = 'Wednesday') AS wednesday,
    count(*) FILTER (dayname(pickup) = 'Thursday') AS thursday,
    count(*) FILTER (dayname(pickup) = 'Friday') AS friday,
    count(*) FILTER (dayname(pickup) = 'Saturday') AS saturday
FROM (SELECT *, unnest(range(24)) AS pickup_hour FROM zones)
LEFT JOIN ${ingest/distinct_trips} ON pickup_location_id = zone_id AND hour(pickup) = pickup_hour
GROUP BY ALL
