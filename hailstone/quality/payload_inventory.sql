-- Every path and JSON type in the successful responses.
WITH RECURSIVE nodes (fetch_id, fetched_at, path, node) AS (
    SELECT fetch_id, fetched_at, NULL::VARCHAR, TRY_CAST(body AS JSON)
    FROM weather_responses
    WHERE status_code = 200 AND json_valid(body) AND regexp_matches(body, '^\s*\{')
    UNION ALL
    SELECT fetch_id, fetched_at,
        CASE json_type(node) WHEN 'ARRAY' THEN nodes.path || '[]'
             ELSE concat_ws('.', nodes.path, child.key) END,
        child.value
    FROM nodes, json_each(node) AS child
    WHERE json_type(node) IN ('ARRAY', 'OBJECT')
)
SELECT path,
    CASE coalesce(json_type(node), 'NULL') WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array'
         WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
         ELSE 'number' END AS json_type,
    count(DISTINCT fetch_id) AS responses,
    min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM nodes
WHERE path IS NOT NULL
GROUP BY 1, 2
