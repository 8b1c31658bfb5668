-- Each customer's bills of known trips, totalled.
SELECT customer_id, count(*) AS number_of_trips, sum(total_spent) AS total_spent,
    avg(tip_ratio) AS avg_tip_percentage
FROM ${ingest/distinct_trips}
JOIN customer_data USING (trip_id)
WHERE customer_id IS NOT NULL
GROUP BY ALL
