-- Each observation once, from its earliest fetch.
SELECT observed_epoch, fetch_id, count(*) OVER (PARTITION BY observed_epoch) AS fetches,
    * EXCLUDE (fetch_id, fetched_at, status_code, body, observed_epoch, missing_field, reason)
FROM ${ingest/flattened_responses}
WHERE reason IS NULL AND observed_epoch IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY observed_epoch ORDER BY fetched_at, fetch_id) = 1
