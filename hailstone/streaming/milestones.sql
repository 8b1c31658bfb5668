-- When each customer first had over 10 bills that sum to over 300.
SELECT DISTINCT ON (customer_id) * FROM (
    SELECT customer_id, billed_at AS reached_at, count(*) OVER so_far AS bills,
        (sum(cents) OVER so_far)::BIGINT AS spent_cents
    FROM ${reports/dated_bills}
    WINDOW so_far AS (PARTITION BY customer_id ORDER BY billed_at)
)
WHERE bills > 10 AND spent_cents > 30000
ORDER BY customer_id, reached_at
