SELECT *, split_part(hash_id, '-', 1) AS story_id FROM other_events
WHERE app_name NOT IN ('mini', 'lite') AND tenant NOT IN ('hi', 'HINDI', 'Hindi', 'hindi')
  AND event_name IN ('Notification Shown', 'Notification Opened') AND device_id <> ''
