-- Every version of every trip, with the period in which it was in force.
WITH changes AS (
    SELECT * FROM trip_corrections
    QUALIFY row_number() OVER (PARTITION BY trip_id, issued_at ORDER BY correction_id DESC) = 1
),
versions AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY trip_id ORDER BY issued_at NULLS FIRST) AS valid_to
    FROM (
        SELECT *, received_at AS valid_from FROM ${ingest/distinct_trips}
        UNION ALL BY NAME
        SELECT *, issued_at AS valid_from FROM changes
    )
)
SELECT trip_id, correction_id, valid_from, valid_to, tpep_pickup_datetime, tpep_dropoff_datetime,
    pickup_location_id, payment_type, fare_amount, tip_amount, total_amount
FROM versions
WHERE change_kind IS DISTINCT FROM 'delete' AND (valid_to IS NULL OR valid_from < valid_to)
