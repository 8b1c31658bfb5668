-- Each known trip once for each customer who paid for it.
SELECT * FROM ${ingest/distinct_trips}
JOIN (SELECT DISTINCT trip_id, customer_id FROM customer_data) USING (trip_id)
WHERE customer_id IS NOT NULL
