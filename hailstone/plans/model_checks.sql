-- The failures of the unique and not-null checks on the models' keys.
WITH checked (model, column_name, entries) AS (VALUES
    ('starter_first', 'id', [1, NULL]::BIGINT[]),
    ('starter_second', 'id', [1]),
    ('stg_taxi', 'trip_id', ARRAY(SELECT trip_id FROM ${ingest/fact_trips})),
    ('stg_weather', 'id', ARRAY(SELECT id FROM dim_weather)),
    ('trip_weather_join', 'trip_id', ARRAY(SELECT trip_id FROM ${marts/trip_reading_pairs})),
    ('high_value_customers', 'customer_id',
        ARRAY(SELECT customer_id FROM ${marts/high_value_customers})),
    ('customer_data', 'trip_id', ARRAY(SELECT trip_id FROM customer_data))
),
counts AS (
    SELECT model, entry, count(*) AS copies
    FROM (SELECT model, unnest(entries) AS entry FROM checked)
    GROUP BY ALL
),
outcomes AS (
    SELECT model, column_name, count(entry) FILTER (copies > 1) AS "unique",
        coalesce(max(copies) FILTER (entry IS NULL), 0) AS not_null
    FROM checked LEFT JOIN counts USING (model)
    GROUP BY ALL
)
SELECT *, failures = 0 AS passed
FROM outcomes UNPIVOT (failures FOR check_name IN ("unique", not_null))
