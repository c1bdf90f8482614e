SELECT *, CASE WHEN json_valid(raw_line) AND regexp_matches(raw_line, '^\s*\{') THEN raw_line::JSON END AS line
FROM raw_lines
