SELECT *, split_part(hash_id, '-', 1) AS story_id FROM front_events
WHERE app_name NOT IN ('mini', 'lite') AND tenant NOT IN ('hi', 'HINDI', 'Hindi', 'hindi')
  AND device_id <> '' AND story_id <> ''
