-- Each trip once, with short names for the derived values that the other files use.
SELECT DISTINCT *,
    tpep_pickup_datetime AS pickup,
    tpep_dropoff_datetime AS dropoff,
    date_diff('second', date_trunc('second', pickup), date_trunc('second', dropoff)) AS duration,
    tip_amount / nullif(fare_amount, 0) AS tip_ratio,
    CASE WHEN trip_distance > 5 THEN '>5 km' WHEN trip_distance > 2 THEN '2-5 km'
         WHEN trip_distance <= 2 THEN '0-2 km' END AS band,
    CASE payment_type WHEN 1 THEN 'Credit Card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No Charge'
         WHEN 4 THEN 'Disputed' ELSE 'Unknown' END AS payment
FROM taxi_trips
