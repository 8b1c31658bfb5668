-- Customers above the thresholds at a 15 percent tip, with their habits.
WITH pairs AS (
    SELECT customer_id, bill.passenger_count, pickup_location_id, payment,
        count(pickup_location_id) OVER (PARTITION BY customer_id, pickup_location_id) AS from_there,
        count(*) OVER (PARTITION BY customer_id, payment) AS paid_so
    FROM ${ingest/distinct_trips}
    JOIN customer_data AS bill USING (trip_id)
),
habits AS (
    SELECT customer_id, avg(passenger_count) AS avg_passengers,
        first(pickup_location_id ORDER BY from_there DESC, pickup_location_id) AS usual_location_id,
        first(payment ORDER BY paid_so DESC, payment) AS usual_payment
    FROM pairs
    GROUP BY customer_id
)
SELECT totals.*, avg_passengers, usual_location_id, zone_name AS usual_zone_name, usual_payment
FROM ${marts/customer_totals} AS totals
JOIN habits USING (customer_id)
LEFT JOIN zones ON zone_id = usual_location_id
WHERE number_of_trips > 10 AND round(total_spent, 2) > 300 AND round(avg_tip_percentage, 9) > 0.15
