-- Each day's weather fetches by their outcome.
SELECT fetched_at::DATE AS fetch_date, count(*) AS fetches,
    count(*) FILTER (reason = 'http_error') AS failed_calls,
    count(*) FILTER (reason <> 'http_error') AS bad_bodies,
    count(*) FILTER (reason IS NULL) AS usable,
    count(*) FILTER (
        reason IS NULL AND floor(epoch(fetched_at)) + 5 * 3600 - observed_epoch > 3600
    ) AS stale,
    count(DISTINCT observed_epoch) FILTER (reason IS NULL) AS observations
FROM ${ingest/flattened_responses}
GROUP BY fetch_date
