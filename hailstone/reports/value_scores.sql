-- Each customer's fifth by recency, frequency and spending.
WITH customers AS (
    SELECT customer_id, max(billed_at) AS last_billed_at, count(DISTINCT trip_id) AS trips,
        sum(cents)::BIGINT AS spent_cents
    FROM ${reports/dated_bills}
    GROUP BY customer_id
)
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY last_billed_at) - 1) // count(*) OVER ())::INT AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY trips) - 1) // count(*) OVER ())::INT AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY spent_cents) - 1) // count(*) OVER ())::INT AS spend_score,
    rank() OVER (ORDER BY spent_cents DESC) AS spend_rank
FROM customers
