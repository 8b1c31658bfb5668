-- How each file's measures are spread, against all other files.
WITH measures AS (
    FROM (
        SELECT source_file, COLUMNS(['passenger_count', 'trip_distance', 'payment_type',
            'fare_amount', 'extra', 'tip_amount', 'tolls_amount', 'total_amount'])::DOUBLE
        FROM taxi_trips
    )
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (source_file))))
),
counts AS (
    SELECT source_file, column_name,
        CASE WHEN value = 0 THEN 0
             WHEN isfinite(value) THEN sign(value) * 2 ** floor(log2(abs(value)) + 1e-9) END AS class,
        count(*) AS n
    FROM measures GROUP BY ALL
),
shares AS (
    SELECT *, sum(n) OVER own AS own_rows,
        n / own_rows - (sum(n) OVER (PARTITION BY column_name, class) - n)
            / nullif(sum(n) OVER (PARTITION BY column_name) - own_rows, 0) AS surplus
    FROM counts
    WINDOW own AS (PARTITION BY source_file, column_name)
)
SELECT source_file, column_name, sum(n)::BIGINT AS row_count,
    sum((surplus + abs(surplus)) / 2) AS shifted_share,
    max(surplus) AS largest_surplus,
    first(class ORDER BY round(surplus, 9) DESC, class DESC NULLS LAST)
        FILTER (round(surplus, 9) > 0) AS surplus_class
FROM shares
GROUP BY ALL
