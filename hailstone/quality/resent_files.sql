-- Files whose text had landed before under another name.
SELECT file_path, landed_at,
    first(file_path) OVER same_text AS first_path,
    first(landed_at) OVER same_text AS first_landed_at
FROM weather_files
WHERE NOT regexp_full_match(content, '[ \t\r\n]*')
WINDOW same_text AS (PARTITION BY content ORDER BY landed_at, file_path)
QUALIFY file_path <> first_path
