-- Hourly pickups against each weather measure, per hour of the day.
WITH medians AS (
    SELECT measure, date_trunc('hour', date_insertion) AS hour_start, median(value) AS x
    FROM weather_history UNPIVOT (value FOR measure IN (
        temperature, humidite_wm, vitesse_vent_m_per_sec, precipitations_1h_mm_per_h,
        couverture_nuageuse_perc
    ))
    WHERE isfinite(value)
    GROUP BY ALL
),
pairs AS (
    SELECT measure, hour_start, x, count(DISTINCT trip_id) AS y
    FROM medians
    LEFT JOIN taxi_trips ON hour_start = date_trunc('hour', tpep_pickup_datetime)
    GROUP BY ALL
)
SELECT measure, hour(hour_start)::INT AS hour_of_day, count(*) AS points,
    CASE WHEN points >= 3 AND min(x) < max(x) AND min(y) < max(y) THEN corr(y, x) END
        AS correlation,
    CASE WHEN correlation IS NOT NULL THEN regr_slope(y, x) END AS slope
FROM pairs
GROUP BY measure, hour_of_day
