WITH reads AS (
    SELECT DISTINCT device_id, split_part(hash_id, '-', 1) AS story_id, event_timestamp, interest_level
    FROM level_events
    WHERE event_timestamp IS NOT NULL AND interest_level IS NOT NULL
)
SELECT reads.*, device_side.embedding || story_side.embedding AS features,
       hour(epoch_ms(event_timestamp))::INTEGER AS hour_of_day,
       (hour(epoch_ms(event_timestamp)) // 6)::INTEGER AS quarter_of_day,
       (dayofweek(epoch_ms(event_timestamp)) + 1)::INTEGER AS day_of_week,
       (dayname(epoch_ms(event_timestamp)) IN ('Friday', 'Saturday'))::INTEGER AS is_weekend,
       if(row_number() OVER (ORDER BY event_timestamp, device_id, story_id, interest_level)
          <= 7 * count(*) OVER () // 10, 'train', 'test') AS split_name
FROM reads
JOIN ${stored_device_vectors} AS device_side USING (device_id)
JOIN ${story_vectors} AS story_side USING (story_id)
