-- From each day's metered charges to its net revenue, in cents.
WITH versions AS (
    SELECT *, false AS is_final FROM ${ingest/each_trip_once}
    UNION ALL BY NAME
    SELECT *, true AS is_final FROM ${ingest/corrected_trips}
),
amounts AS (
    SELECT tpep_pickup_datetime::DATE AS pickup_date, is_final,
        coalesce(payment_type IN (3, 4), false) AS is_unpaid,
        coalesce(TRY_CAST(round(total_amount * 100) AS BIGINT), 0) AS cents
    FROM versions
)
SELECT pickup_date,
    sum(if(is_final, 0, greatest(cents, 0)))::BIGINT AS charged_cents,
    sum(if(is_final, 0, least(cents, 0)))::BIGINT AS refunded_cents,
    sum(if(is_final, cents, -cents))::BIGINT AS corrected_cents,
    sum(if(is_final AND is_unpaid, -cents, 0))::BIGINT AS unpaid_cents,
    sum(if(is_final AND NOT is_unpaid, cents, 0))::BIGINT AS net_cents
FROM amounts
GROUP BY pickup_date
