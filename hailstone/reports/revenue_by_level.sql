-- Revenue by month, borough and zone, with subtotals.
SELECT
    CASE grouping(pickup_month, borough, pickup_location_id)
         WHEN 0 THEN 'zone' WHEN 1 THEN 'borough' WHEN 3 THEN 'month' ELSE 'all' END AS level,
    pickup_month, borough, pickup_location_id, count(*) AS trips,
    sum(fare_amount) AS fares, sum(tip_amount) AS tips, sum(total_amount) AS revenue
FROM (SELECT *, date_trunc('month', pickup)::DATE AS pickup_month FROM ${ingest/distinct_trips})
LEFT JOIN zones ON zone_id = pickup_location_id
GROUP BY ROLLUP (pickup_month, borough, pickup_location_id)
HAVING count(*) > 0
