SELECT split_part(hash_id, '-', 1) AS story_id, event_timestamp // 21600000 * 21600000 AS window_start_ms,
       count(*) AS views, avg(time_spent) AS mean_seconds
FROM front_events
WHERE event_name = 'TimeSpent-Front' AND story_id <> '' AND time_spent >= 0 AND time_spent < 100
  AND event_timestamp >= epoch_ms((event_date - 1)::TIMESTAMP)
  AND event_timestamp < epoch_ms((event_date + 1)::TIMESTAMP)
GROUP BY ALL
