-- Each customer's group of accounts that split fares connect.
WITH RECURSIVE bills AS (SELECT DISTINCT * FROM customer_data WHERE customer_id IS NOT NULL),
links AS (
    SELECT DISTINCT one.customer_id, other.customer_id AS partner
    FROM bills AS one JOIN bills AS other USING (trip_id)
),
reached (origin, customer_id) AS (
    SELECT customer_id, customer_id FROM links GROUP BY 1 HAVING min(partner) = customer_id
    UNION
    SELECT origin, partner FROM reached JOIN links USING (customer_id) WHERE partner > origin
),
members AS (SELECT customer_id, min(origin) AS group_id FROM reached GROUP BY customer_id)
SELECT customer_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
    coalesce(sum(sum(total_spent)) OVER (PARTITION BY group_id), 0) AS group_spent
FROM members JOIN bills USING (customer_id)
GROUP BY customer_id, group_id
