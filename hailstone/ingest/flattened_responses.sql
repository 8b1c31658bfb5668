-- Every response with its verdict and weather fields. A value's JSON text casts to a number only
-- if it is one, since a string keeps its quotes.
WITH documents AS (
    SELECT *,
        CASE WHEN status_code = 200 AND json_valid(body) AND regexp_matches(body, '^\s*\{')
             THEN body::JSON END AS doc
    FROM weather_responses
),
fields AS (
    SELECT *,
        CASE WHEN json_type(doc, '$.weather[0].description') = 'VARCHAR'
             THEN doc ->> '$.weather[0].description' END AS description_temps,
        round_even(TRY_CAST((doc -> '$.main.temp')::VARCHAR AS DOUBLE) * 100, 0) / 100
            AS temperature,
        round_even(TRY_CAST((doc -> '$.main.feels_like')::VARCHAR AS DOUBLE) * 100, 0) / 100
            AS temperature_ressentie_c,
        TRY_CAST((doc -> '$.main.humidity')::VARCHAR AS DOUBLE) AS humidite_wm,
        TRY_CAST((doc -> '$.main.pressure')::VARCHAR AS DOUBLE) AS pression_atmospherique_hpa,
        TRY_CAST((doc -> '$.main.sea_level')::VARCHAR AS DOUBLE) AS niveau_mer_hpa,
        TRY_CAST((doc -> '$.main.grnd_level')::VARCHAR AS DOUBLE) AS pression_sol_hpa,
        TRY_CAST((doc -> '$.wind.speed')::VARCHAR AS DOUBLE) AS vitesse_vent_m_per_sec,
        TRY_CAST((doc -> '$.wind.deg')::VARCHAR AS DOUBLE) AS direction_vent_deg,
        coalesce(TRY_CAST((doc -> '$.wind.gust')::VARCHAR AS DOUBLE), 0) AS rafales_vent_m_per_sec,
        coalesce(TRY_CAST((doc -> '$.rain.1h')::VARCHAR AS DOUBLE), 0)
            AS precipitations_1h_mm_per_h,
        TRY_CAST((doc -> '$.clouds.all')::VARCHAR AS DOUBLE) AS couverture_nuageuse_perc,
        TRY_CAST(regexp_extract((doc -> '$.sys.sunrise')::VARCHAR, '^-?\d+$') AS BIGINT) AS sunrise,
        TRY_CAST(regexp_extract((doc -> '$.sys.sunset')::VARCHAR, '^-?\d+$') AS BIGINT) AS sunset,
        TRY_CAST(regexp_extract((doc -> '$.dt')::VARCHAR, '^-?\d+$') AS BIGINT) AS observed_epoch
    FROM documents
)
SELECT * EXCLUDE (doc, sunrise, sunset),
    (TIME '00:00:00' + to_seconds(sunrise % 86400))::VARCHAR AS heure_lever_soleil,
    (TIME '00:00:00' + to_seconds(sunset % 86400))::VARCHAR AS heure_coucher_soleil,
    CASE WHEN doc IS NULL THEN NULL
         WHEN description_temps IS NULL THEN 'weather[0].description'
         WHEN temperature IS NULL THEN 'main.temp'
         WHEN temperature_ressentie_c IS NULL THEN 'main.feels_like'
         WHEN humidite_wm IS NULL THEN 'main.humidity'
         WHEN pression_atmospherique_hpa IS NULL THEN 'main.pressure'
         WHEN vitesse_vent_m_per_sec IS NULL THEN 'wind.speed'
         WHEN direction_vent_deg IS NULL THEN 'wind.deg'
         WHEN couverture_nuageuse_perc IS NULL THEN 'clouds.all'
         WHEN sunrise IS NULL THEN 'sys.sunrise'
         WHEN sunset IS NULL THEN 'sys.sunset' END AS missing_field,
    CASE WHEN status_code IS DISTINCT FROM 200 THEN 'http_error'
         WHEN body IS NULL OR regexp_full_match(body, '[ \t\r\n]*') THEN 'empty'
         WHEN doc IS NULL THEN 'not_object'
         WHEN missing_field IS NOT NULL THEN 'missing_field' END AS reason
FROM fields
