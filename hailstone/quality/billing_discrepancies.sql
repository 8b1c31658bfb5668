-- Trip ids whose bills and meter do not agree.
WITH meters AS (
    SELECT DISTINCT trip_id, true AS metered,
        TRY_CAST(round(total_amount * 100) AS BIGINT) AS meter_cents
    FROM taxi_trips
),
bills AS (
    SELECT trip_id, count(*) AS bills,
        sum(TRY_CAST(round(total_spent * 100) AS BIGINT))::BIGINT AS billed_cents
    FROM (SELECT DISTINCT * FROM customer_data)
    GROUP BY trip_id
)
SELECT trip_id,
    CASE WHEN metered IS NULL THEN 'no_trip'
         WHEN bills IS NULL THEN 'no_bill'
         WHEN meter_cents IS NULL OR billed_cents IS NULL THEN 'no_amount'
         WHEN meter_cents <> billed_cents THEN 'mismatch' END AS status,
    meter_cents, billed_cents, coalesce(bills, 0) AS bill_count
FROM meters FULL JOIN bills USING (trip_id)
WHERE status IS NOT NULL
