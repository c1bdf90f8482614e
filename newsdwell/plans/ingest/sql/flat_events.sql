SELECT * FROM (
    SELECT folder_date,
           json_extract_string(line, '$.event_name') AS event_name,
           json_extract_string(line, '$.device_id') AS device_id,
           split_part(json_extract_string(line, '$.hashId'), '-', 1) AS story_id,
           try_cast(json_extract_string(line, '$.short_time') AS DOUBLE) AS time_spent,
           try_cast(json_extract_string(line, '$.at') AS BIGINT) AS event_timestamp
    FROM ${parsed_lines}
    WHERE feed = 'flat'
)
WHERE device_id <> '' AND story_id <> ''
