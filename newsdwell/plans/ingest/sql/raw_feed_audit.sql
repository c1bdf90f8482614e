WITH judged AS (
    SELECT *,
           CASE WHEN line IS NULL THEN []
                WHEN feed = 'batch'
                THEN [json_extract_string(entry, '$.properties.deviceId')
                      FOR entry IN json_extract(line, '$.batch[*]')]
                WHEN json_extract_string(line, '$.event_name') IS NULL THEN []
                ELSE [json_extract_string(line, '$.device_id')] END AS event_devices
    FROM ${parsed_lines}
)
SELECT feed, folder_date, folder_hour,
       count(*) AS line_count,
       count(*) FILTER (line IS NULL) AS unreadable,
       count(*) FILTER (line IS NOT NULL AND len(event_devices) = 0) AS eventless,
       sum(len(event_devices))::BIGINT AS event_count,
       sum(len([1 FOR device IN event_devices IF coalesce(device, '') = '']))::BIGINT AS no_device
FROM judged
GROUP BY ALL
