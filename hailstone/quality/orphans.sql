-- Ids that are referred to but do not exist.
WITH orphans (table_name, column_name, parent_table, key_value) AS (
    SELECT 'customer_data', 'trip_id', 'taxi_trips', trip_id
    FROM customer_data ANTI JOIN taxi_trips USING (trip_id)
    UNION ALL
    SELECT 'trip_corrections', 'trip_id', 'taxi_trips', trip_id
    FROM trip_corrections ANTI JOIN taxi_trips USING (trip_id)
    UNION ALL
    SELECT 'taxi_trips', 'pickup_location_id', 'zones', pickup_location_id
    FROM taxi_trips ANTI JOIN zones ON zone_id = pickup_location_id
    UNION ALL
    SELECT 'taxi_trips', 'dropoff_location_id', 'zones', dropoff_location_id
    FROM taxi_trips ANTI JOIN zones ON zone_id = dropoff_location_id
)
SELECT *, count(*) AS row_count FROM orphans WHERE key_value IS NOT NULL GROUP BY ALL
