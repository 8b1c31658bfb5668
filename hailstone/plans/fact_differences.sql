-- The trips whose fact row the corrections change. A ratio that is not finite counts as null.
WITH versions AS (
    SELECT * REPLACE (if(isfinite(tip_percentage), tip_percentage, NULL) AS tip_percentage)
    FROM (SELECT false AS is_new, * FROM ${ingest/fact_trips}
          UNION ALL SELECT true, * FROM ${ingest/corrected_fact_trips})
),
compared AS (
    SELECT trip_id, a.is_new IS NULL AS is_added, b.is_new IS NULL AS is_gone,
        concat_ws(',',
            if(a.trip_duration IS DISTINCT FROM b.trip_duration, 'trip_duration', NULL),
            if(a.distance_category IS DISTINCT FROM b.distance_category, 'distance_category', NULL),
            if(a.payment_type IS DISTINCT FROM b.payment_type, 'payment_type', NULL),
            if(a.tip_percentage IS DISTINCT FROM b.tip_percentage, 'tip_percentage', NULL),
            if(a.pickup_hour IS DISTINCT FROM b.pickup_hour, 'pickup_hour', NULL),
            if(a.pickup_dayofweek IS DISTINCT FROM b.pickup_dayofweek, 'pickup_dayofweek', NULL),
            if(a.pickup_location_id IS DISTINCT FROM b.pickup_location_id,
                'pickup_location_id', NULL),
            if(a.zone_name IS DISTINCT FROM b.zone_name, 'zone_name', NULL)) AS changed
    FROM (SELECT * FROM versions WHERE NOT is_new) a
    FULL JOIN (SELECT * FROM versions WHERE is_new) b USING (trip_id)
)
SELECT trip_id,
    CASE WHEN is_added THEN 'insert' WHEN is_gone THEN 'delete' ELSE 'update' END AS action,
    if(is_added OR is_gone, NULL, changed) AS changed_columns
FROM compared
WHERE is_added OR is_gone OR changed <> ''
