-- Daily zone totals before and after the corrections, where these touch them.
WITH both_states AS (
    SELECT DISTINCT *, false AS is_after FROM taxi_trips
    UNION ALL BY NAME
    SELECT *, true AS is_after FROM ${ingest/corrected_trips}
)
SELECT tpep_pickup_datetime::DATE AS pickup_date, pickup_location_id,
    count(*) FILTER (NOT is_after) AS trips_before,
    count(*) FILTER (is_after) AS trips_after,
    coalesce(sum(total_amount) FILTER (NOT is_after), 0) AS revenue_before,
    coalesce(sum(total_amount) FILTER (is_after), 0) AS revenue_after
FROM both_states
WHERE pickup_date IS NOT NULL AND pickup_location_id IS NOT NULL
GROUP BY pickup_date, pickup_location_id
HAVING bool_or(trip_id IN (SELECT trip_id FROM trip_corrections))
