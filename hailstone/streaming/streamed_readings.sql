-- The weather table after streaming, without the ids and insertion times that writing assigns.
SELECT * EXCLUDE (landed_at) FROM ${sources/landed_readings}
