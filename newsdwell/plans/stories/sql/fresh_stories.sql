SELECT DISTINCT story_id FROM ${eligible_articles}
WHERE created_at > '2024-03-25 12:00:00' AND created_at < '2024-03-28 12:00:00'
