-- Each raw trip once.
SELECT DISTINCT * FROM taxi_trips
