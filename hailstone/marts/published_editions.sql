-- The rows and trips of each mart, from what had arrived before March and from everything.
SELECT 1 AS edition, * FROM (
    WITH early_trips AS (SELECT * FROM taxi_trips WHERE received_at < '2023-03-01'),
        early_readings AS (SELECT * FROM dim_weather WHERE date_insertion < '2023-03-01')
    SELECT * FROM (
        WITH taxi_trips AS (SELECT * FROM early_trips),
            dim_weather AS (SELECT * FROM early_readings)
        SELECT * FROM ${marts/mart_sizes}
    )
)
UNION ALL
SELECT 2, * FROM ${marts/mart_sizes}
