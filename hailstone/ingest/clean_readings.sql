-- Each polled reading once per date, in Celsius and with one spelling per description.
WITH finite AS (
    SELECT id, description_temps,
        CASE WHEN isfinite(COLUMNS('^temp|_(wm|hpa|sec|deg|h|perc)$'))
             THEN COLUMNS('^temp|_(wm|hpa|sec|deg|h|perc)$') END,
        nullif(regexp_extract(COLUMNS('^heure'), '^([01]\d|2[0-3])(:[0-5]\d){2}$'), ''),
        date_insertion
    FROM weather_history
),
cleaned AS (
    SELECT * REPLACE (
        nullif(trim(lower(nfc_normalize(description_temps)), ' '), '') AS description_temps,
        if(temperature > 150, round_even((temperature - 273.15) * 100, 0) / 100, temperature)
            AS temperature,
        if(temperature_ressentie_c > 150,
           round_even((temperature_ressentie_c - 273.15) * 100, 0) / 100,
           temperature_ressentie_c) AS temperature_ressentie_c
    )
    FROM finite
)
SELECT * EXCLUDE (date) FROM (
    SELECT min(id) AS id, COLUMNS(* EXCLUDE (id, date_insertion)), date_insertion::DATE AS date,
        arg_min(date_insertion, id) AS date_insertion, count(*) AS copies
    FROM cleaned
    WHERE id NOT IN (SELECT id FROM cleaned WHERE COLUMNS(* EXCLUDE (id, date_insertion)) IS NULL)
    GROUP BY ALL
)
