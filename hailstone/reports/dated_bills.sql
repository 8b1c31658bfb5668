-- Each bill that has a customer and a time, once.
SELECT DISTINCT *, coalesce(TRY_CAST(round(total_spent * 100) AS BIGINT), 0) AS cents
FROM customer_data
WHERE customer_id IS NOT NULL AND billed_at IS NOT NULL
