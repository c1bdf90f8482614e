WITH reads AS (
    SELECT 'stored' AS read_source, device_id, story_id, max(time_spent) AS seconds
    FROM ${english_views}
    WHERE event_date BETWEEN '2024-03-11' AND '2024-03-27'
    GROUP BY ALL
    UNION ALL
    SELECT 'live', device_id, story_id, seconds FROM ${raw_view_ingest} WHERE folder_date = '2024-03-28'
)
SELECT reads.*, prior_seconds, prior_count, coalesce(seconds * prior_count > 2.5 * prior_seconds, false) AS is_engaged
FROM reads JOIN ${story_popularity} USING (story_id)
