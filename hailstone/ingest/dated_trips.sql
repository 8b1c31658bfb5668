-- Each raw trip once, with the date of its pickup.
SELECT DISTINCT *, tpep_pickup_datetime::DATE AS pickup_date FROM taxi_trips
