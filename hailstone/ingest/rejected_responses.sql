-- The responses that are no reading, with the reason.
SELECT fetch_id, reason, missing_field, status_code, body
FROM ${ingest/flattened_responses}
WHERE reason IS NOT NULL
