WITH reads AS (
    SELECT if(event_date <= '2024-03-21', 'train', 'test') AS period_name, device_id, story_id,
           max(time_spent) AS seconds
    FROM ${english_views}
    WHERE event_date BETWEEN '2024-03-11' AND '2024-03-28' AND story_id IN (SELECT story_id FROM ${eligible_articles})
    GROUP BY ALL
)
SELECT reads.*, device_side.embedding || story_side.embedding AS features
FROM reads
JOIN ${stored_device_vectors} AS device_side USING (device_id)
JOIN ${story_vectors} AS story_side USING (story_id)
WHERE seconds < 100
