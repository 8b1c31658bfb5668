-- The reading in every readable file of the older format.
WITH readable AS MATERIALIZED (
    SELECT * FROM weather_legacy_files
    WHERE json_valid(content) AND regexp_matches(content, '^\s*\{')
),
entries AS (
    SELECT file_path, replace(lower(key), ')', '') AS name, arg_max(value, id) AS value
    FROM readable, json_each(content)
    GROUP BY ALL
),
documents AS (
    SELECT file_path,
        try_strptime(regexp_extract(file_path, '(\d{8}_\d{6})\.json$', 1), '%Y%m%d_%H%M%S')
            AS file_time,
        doc
    FROM readable
    LEFT JOIN (SELECT file_path, json_group_object(name, value) AS doc FROM entries GROUP BY 1)
        USING (file_path)
)
SELECT * FROM ${sources/weather_records}
