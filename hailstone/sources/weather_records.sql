-- The 14 weather fields of the JSON column `doc` in `documents`, which the including file defines.
SELECT * EXCLUDE (doc),
    doc ->> 'description_temps' AS description_temps,
    TRY_CAST((doc -> 'temperature')::VARCHAR AS DOUBLE) AS temperature,
    TRY_CAST((doc -> 'temperature_ressentie_c')::VARCHAR AS DOUBLE) AS temperature_ressentie_c,
    TRY_CAST((doc -> 'humidite_wm')::VARCHAR AS DOUBLE) AS humidite_wm,
    TRY_CAST((doc -> 'pression_atmospherique_hpa')::VARCHAR AS DOUBLE)
        AS pression_atmospherique_hpa,
    TRY_CAST((doc -> 'niveau_mer_hpa')::VARCHAR AS DOUBLE) AS niveau_mer_hpa,
    TRY_CAST((doc -> 'pression_sol_hpa')::VARCHAR AS DOUBLE) AS pression_sol_hpa,
    TRY_CAST((doc -> 'vitesse_vent_m_per_sec')::VARCHAR AS DOUBLE) AS vitesse_vent_m_per_sec,
    TRY_CAST((doc -> 'direction_vent_deg')::VARCHAR AS DOUBLE) AS direction_vent_deg,
    TRY_CAST((doc -> 'rafales_vent_m_per_sec')::VARCHAR AS DOUBLE) AS rafales_vent_m_per_sec,
    TRY_CAST((doc -> 'precipitations_1h_mm_per_h')::VARCHAR AS DOUBLE)
        AS precipitations_1h_mm_per_h,
    TRY_CAST((doc -> 'couverture_nuageuse_perc')::VARCHAR AS DOUBLE) AS couverture_nuageuse_perc,
    nullif(regexp_extract(doc ->> 'heure_lever_soleil', '^([01]\d|2[0-3])(:[0-5]\d){2}$'), '')
        AS heure_lever_soleil,
    nullif(regexp_extract(doc ->> 'heure_coucher_soleil', '^([01]\d|2[0-3])(:[0-5]\d){2}$'), '')
        AS heure_coucher_soleil
FROM documents
