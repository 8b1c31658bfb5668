-- The hourly summary over the warehouse's daily readings.
WITH readings AS ${marts/sunrise_readings}
SELECT * FROM ${marts/summary_of_readings}
