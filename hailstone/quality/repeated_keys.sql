-- Key values that occur in more than one row.
WITH keyed (table_name, column_name, key_value, whole_row) AS (
    SELECT 'taxi_trips', 'trip_id', trip_id, hash(t) FROM taxi_trips AS t
    UNION ALL SELECT 'customer_data', 'trip_id', trip_id, hash(t) FROM customer_data AS t
    UNION ALL SELECT 'trip_corrections', 'correction_id', correction_id, hash(t)
        FROM trip_corrections AS t
    UNION ALL SELECT 'zones', 'zone_id', zone_id, hash(t) FROM zones AS t
    UNION ALL SELECT 'weather_history', 'id', id, hash(t) FROM weather_history AS t
)
SELECT table_name, column_name, key_value,
    count(*) AS row_count, count(DISTINCT whole_row) AS distinct_rows
FROM keyed
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
