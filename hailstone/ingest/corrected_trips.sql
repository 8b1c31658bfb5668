-- Raw trips, each once, after their last correction.
SELECT * FROM (
    SELECT * FROM trip_corrections
    QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY issued_at DESC, correction_id DESC) = 1
) WHERE change_kind <> 'delete'
UNION ALL BY NAME
SELECT DISTINCT * FROM taxi_trips ANTI JOIN trip_corrections USING (trip_id)
