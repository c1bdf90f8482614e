SELECT device_id, split_part(hash_id, '-', 1) AS story_id, time_spent, event_timestamp, event_date
FROM front_events
WHERE event_name = 'TimeSpent-Front' AND device_id <> '' AND story_id <> ''
  AND event_date BETWEEN '2024-03-21' AND '2024-03-28'
UNION ALL
SELECT device_id, story_id, time_spent, event_timestamp, epoch_ms(event_timestamp)::DATE
FROM ${flat_events}
WHERE event_name = 'TimeSpent-Front' AND folder_date = '2024-03-28'
  AND event_timestamp >= epoch_ms(TIMESTAMP '2024-03-21') AND event_timestamp < epoch_ms(TIMESTAMP '2024-03-29')
