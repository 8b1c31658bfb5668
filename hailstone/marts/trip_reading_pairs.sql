-- Each trip with every reading whose sunrise falls in its pickup hour.
SELECT * EXCLUDE (
    id, niveau_mer_hpa, pression_sol_hpa, heure_lever_soleil, heure_coucher_soleil, date_insertion
)
FROM ${ingest/fact_trips}
JOIN ${marts/sunrise_readings} USING (pickup_hour)
