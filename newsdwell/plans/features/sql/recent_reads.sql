SELECT device_id, story_id, sum(time_spent) AS seconds, max(event_timestamp) AS last_ms,
       (row_number() OVER (PARTITION BY device_id ORDER BY max(event_timestamp), story_id))::INTEGER AS read_no
FROM ${recent_views}
GROUP BY device_id, story_id
HAVING seconds < 100
   AND last_ms >= epoch_ms(TIMESTAMP '2024-03-21 18:30:00') AND last_ms < epoch_ms(TIMESTAMP '2024-03-28 18:30:00')
