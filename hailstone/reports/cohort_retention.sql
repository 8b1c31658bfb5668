-- Each week's new customers, followed through the later weeks.
WITH bills AS (
    SELECT *, date_trunc('week', min(billed_at) OVER (PARTITION BY customer_id))::DATE AS cohort_week
    FROM ${reports/dated_bills}
),
sizes AS (SELECT cohort_week, count(DISTINCT customer_id) AS cohort_size FROM bills GROUP BY 1)
SELECT cohort_week, ((billed_at::DATE - cohort_week) // 7)::INT AS weeks_since, cohort_size,
    count(DISTINCT customer_id) AS active_customers, active_customers / cohort_size AS retention,
    coalesce(sum(total_spent), 0) AS spent
FROM bills JOIN sizes USING (cohort_week)
GROUP BY 1, 2, 3
