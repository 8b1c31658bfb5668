-- The fact rows of the archive, without the ids that are assigned to them.
WITH taxi_trips AS (
    SELECT *, row_number() OVER () AS trip_id, pulocationid AS pickup_location_id FROM trip_archive
)
SELECT * EXCLUDE (trip_id) FROM ${ingest/fact_trips}
