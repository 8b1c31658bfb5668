-- Tipping by payment type and distance band, with margins.
SELECT coalesce(payment, 'All') AS payment_type, coalesce(band, 'All') AS distance_category,
    count(*) AS trips, avg((tip_amount > 0)::INT) AS tipped_share,
    sum(tip_amount) / sum(fare_amount) AS pooled_tip_ratio, median(tip_ratio) AS median_tip_ratio
FROM ${ingest/distinct_trips}
WHERE isfinite(fare_amount) AND fare_amount > 0 AND isfinite(tip_amount) AND tip_amount >= 0
    AND trip_distance IS NOT NULL
GROUP BY CUBE (payment, band)
HAVING count(*) > 0
