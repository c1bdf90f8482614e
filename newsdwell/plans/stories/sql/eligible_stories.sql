SELECT story_id, count(*) AS editions, epoch_us(min(created_at)) // 1000 AS first_created_ms,
       date_diff('microsecond', max(created_at), TIMESTAMP '2024-03-28 12:00:00') // 3600000000 AS hr_since_publish
FROM ${story_articles}
WHERE story_id IN (SELECT story_id FROM ${eligible_articles}
                   WHERE created_at > '2024-02-10' AND created_at < '2024-03-28 12:00:00')
GROUP BY story_id
