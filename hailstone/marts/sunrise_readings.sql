-- The daily readings that have a valid sunrise, under the pickup hour that they meet.
SELECT *, TRY_CAST(heure_lever_soleil[:2] AS INT) AS pickup_hour
FROM dim_weather
WHERE regexp_full_match(heure_lever_soleil, '([01]\d|2[0-3])(:[0-5]\d){2}')
