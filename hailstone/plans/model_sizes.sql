-- The rows and columns of every model.
SELECT * FROM (VALUES
    ('stg_taxi', 'view', (SELECT count(*) FROM ${ingest/fact_trips}), 9),
    ('stg_weather', 'view', (SELECT count(*) FROM dim_weather), 16),
    ('trip_weather_join', 'view', (SELECT count(*) FROM ${marts/trip_reading_pairs}), 19),
    ('trip_metrics', 'view', 1, 6),
    ('trip_summary_per_hour', 'view', (SELECT count(*) FROM ${marts/hourly_summary}), 5),
    ('high_value_customers', 'view', (SELECT count(*) FROM ${marts/high_value_customers}), 4),
    ('starter_first', 'table', 2, 1),
    ('starter_second', 'view', 1, 1)
) AS sizes (model, materialized, row_count, column_count)
