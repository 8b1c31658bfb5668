-- The hourly summary over each day's first usable response.
WITH readings AS (
    SELECT description_temps, heure_lever_soleil[:2]::INT AS pickup_hour
    FROM ${ingest/flattened_responses}
    WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY fetched_at::DATE ORDER BY fetched_at, fetch_id) = 1
)
SELECT * FROM ${marts/summary_of_readings}
