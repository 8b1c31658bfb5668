-- Each mart's rows, and the trips that it accounts for.
SELECT 'trip_weather_join' AS mart, count(*) AS row_count, count(DISTINCT trip_id) AS trips
FROM ${marts/trip_reading_pairs}
UNION ALL
SELECT 'trip_metrics', count(*), sum(total_trips)::BIGINT FROM ${marts/overall_metrics}
UNION ALL
SELECT 'trip_summary_per_hour', count(*), coalesce(sum(number_of_trips), 0)::BIGINT
FROM ${marts/hourly_summary}
UNION ALL
SELECT 'high_value_customers', count(*), coalesce(sum(number_of_trips), 0)::BIGINT
FROM ${marts/high_value_customers}
