-- The 14 weather fields of every usable response.
SELECT * EXCLUDE (fetch_id, fetched_at, status_code, body, observed_epoch, missing_field, reason)
FROM ${ingest/flattened_responses}
WHERE reason IS NULL
