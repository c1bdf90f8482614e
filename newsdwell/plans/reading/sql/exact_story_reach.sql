SELECT story_id, count(*) AS views, count(DISTINCT event_date) AS day_count, count(DISTINCT device_id) AS reach
FROM ${english_views}
GROUP BY story_id
