-- The fact table after all corrections.
WITH corrected AS ${ingest/corrected_trips}
SELECT * FROM (WITH taxi_trips AS (SELECT * FROM corrected) SELECT * FROM ${ingest/fact_trips})
