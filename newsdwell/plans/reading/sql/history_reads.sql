SELECT device_id, story_id, max(time_spent) AS seconds
FROM ${english_views}
WHERE event_date BETWEEN '2024-02-10' AND '2024-03-10'
  AND story_id IN (SELECT story_id FROM ${eligible_articles})
GROUP BY ALL
