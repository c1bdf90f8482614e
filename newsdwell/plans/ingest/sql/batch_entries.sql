SELECT folder_date, folder_hour, unnest(json_extract(line, '$.batch[*]')) AS entry
FROM ${parsed_lines}
WHERE feed = 'batch'
