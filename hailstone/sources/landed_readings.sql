-- One row per non-blank line of the landed weather files.
WITH documents AS (
    SELECT landed_at, CASE WHEN json_valid(line) THEN line::JSON END AS doc
    FROM (SELECT landed_at, unnest(string_split(content, chr(10))) AS line FROM weather_files)
    WHERE NOT regexp_full_match(line, '[ \t\r]*')
)
SELECT * FROM ${sources/weather_records}
