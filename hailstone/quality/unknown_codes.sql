-- Codes outside the documented ones.
WITH coded AS (
    SELECT 'taxi_trips' AS table_name, trip_id AS row_id, * FROM taxi_trips
    UNION ALL BY NAME
    SELECT 'trip_corrections' AS table_name, correction_id AS row_id, * FROM trip_corrections
)
SELECT table_name, column_name, value, count(*) AS row_count, min(row_id) AS example_row_id
FROM coded, LATERAL (
    VALUES ('change_kind', change_kind, ['upsert', 'delete']),
           ('vendor_code', vendor_code::VARCHAR, ['1', '2', '6']),
           ('rate_code', rate_code::VARCHAR, ['1', '2', '3', '5', '99']),
           ('store_and_fwd_flag', store_and_fwd_flag, ['Y', 'N']),
           ('payment_type', payment_type::VARCHAR, ['1', '2', '3', '4'])
) AS checked (column_name, value, accepted)
WHERE NOT list_contains(accepted, value)
GROUP BY ALL
