WITH parsed AS (
    SELECT folder_date,
           json_extract_string(entry, '$.event') AS event_name,
           json_extract_string(entry, '$.properties.deviceId') AS device_id,
           split_part(json_extract_string(entry, '$.properties.hashId'), '-', 1) AS story_id,
           json_extract_string(entry, '$.properties.timeSpent') AS spent
    FROM ${batch_entries}
)
SELECT folder_date, device_id, story_id, max(try_cast(spent AS INTEGER)) AS seconds
FROM parsed
WHERE lower(event_name) = 'timespent-front' AND device_id <> '' AND story_id <> ''
  AND regexp_full_match(spent, '[0-9]+') AND try_cast(spent AS INTEGER) <= 100
GROUP BY ALL
