-- files_written is the most that a day may have; a day under 32 MB has exactly one.
SELECT landed_at::DATE AS landed_date, count(*) AS line_count,
    count(DISTINCT line) AS distinct_lines, sum(strlen(line))::BIGINT AS line_bytes,
    ceil(line_bytes / (32 * 1024 * 1024))::BIGINT AS files_written
FROM (SELECT landed_at, unnest(regexp_split_to_array(content, '\r?\n')) AS line FROM weather_files)
WHERE NOT regexp_full_match(line, '[ \t]*')
GROUP BY landed_date
