-- Each trip's last correction, set against the meter's record.
WITH winners AS (
    SELECT * FROM trip_corrections
    QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY issued_at DESC, correction_id DESC) = 1
)
SELECT w.trip_id, correction_id, issued_at,
    CASE WHEN change_kind = 'delete' THEN if(t.trip_id IS NULL, 'nothing_to_remove', 'removed')
         WHEN t.trip_id IS NULL THEN 'added'
         WHEN differences = '' THEN 'unchanged'
         ELSE 'changed' END AS effect,
    if(effect = 'changed', differences, NULL) AS changed_columns,
    coalesce(TRY_CAST(round(if(change_kind = 'delete', 0, w.total_amount) * 100) AS BIGINT), 0)
        - coalesce(TRY_CAST(round(t.total_amount * 100) AS BIGINT), 0) AS total_change_cents
FROM winners AS w
LEFT JOIN ${ingest/each_trip_once} AS t ON t.trip_id = w.trip_id,
LATERAL (
    SELECT concat_ws(',',
        if(w.vendor_code IS DISTINCT FROM t.vendor_code, 'vendor_code', NULL),
        if(w.tpep_pickup_datetime IS DISTINCT FROM t.tpep_pickup_datetime,
            'tpep_pickup_datetime', NULL),
        if(w.tpep_dropoff_datetime IS DISTINCT FROM t.tpep_dropoff_datetime,
            'tpep_dropoff_datetime', NULL),
        if(w.passenger_count IS DISTINCT FROM t.passenger_count, 'passenger_count', NULL),
        if(w.trip_distance IS DISTINCT FROM t.trip_distance, 'trip_distance', NULL),
        if(w.rate_code IS DISTINCT FROM t.rate_code, 'rate_code', NULL),
        if(w.store_and_fwd_flag IS DISTINCT FROM t.store_and_fwd_flag,
            'store_and_fwd_flag', NULL),
        if(w.pickup_location_id IS DISTINCT FROM t.pickup_location_id,
            'pickup_location_id', NULL),
        if(w.dropoff_location_id IS DISTINCT FROM t.dropoff_location_id,
            'dropoff_location_id', NULL),
        if(w.payment_type IS DISTINCT FROM t.payment_type, 'payment_type', NULL),
        if(w.fare_amount IS DISTINCT FROM t.fare_amount, 'fare_amount', NULL),
        if(w.extra IS DISTINCT FROM t.extra, 'extra', NULL),
        if(w.tip_amount IS DISTINCT FROM t.tip_amount, 'tip_amount', NULL),
        if(w.tolls_amount IS DISTINCT FROM t.tolls_amount, 'tolls_amount', NULL),
        if(w.total_amount IS DISTINCT FROM t.total_amount, 'total_amount', NULL)
    ) AS differences
)
