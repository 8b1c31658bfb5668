-- Each date's trips by daylight and darkness.
WITH sun AS (
    SELECT DISTINCT ON (day) date_insertion::DATE AS day,
        TRY_CAST(heure_lever_soleil AS TIME) - INTERVAL 5 HOUR AS sunrise,
        TRY_CAST(heure_coucher_soleil AS TIME) - INTERVAL 5 HOUR AS sunset
    FROM ${marts/sunrise_readings}
    WHERE regexp_full_match(heure_coucher_soleil, '([01]\d|2[0-3])(:[0-5]\d){2}')
    ORDER BY day, id DESC
)
SELECT pickup::DATE AS pickup_date,
    CASE WHEN day IS NULL THEN 'unknown'
         WHEN pickup::TIME >= sunrise AND pickup::TIME < sunset THEN 'day'
         ELSE 'night' END AS light,
    count(*) AS trips, avg(duration) AS avg_trip_duration, sum(total_amount) AS revenue
FROM ${ingest/distinct_trips}
LEFT JOIN sun ON day = pickup::DATE
WHERE pickup IS NOT NULL
GROUP BY ALL
