WITH reads AS (
    SELECT story_id, max(time_spent) AS seconds, false AS is_live
    FROM ${english_views}
    WHERE event_date IN ('2024-03-25', '2024-03-26')
    GROUP BY device_id, story_id
    UNION ALL
    SELECT story_id, seconds, true FROM ${raw_view_ingest} WHERE folder_date IN ('2024-03-27', '2024-03-28')
)
SELECT story_id, count(*) AS read_count, count(*) FILTER (is_live) AS live_count, avg(seconds) AS mean_seconds
FROM reads JOIN ${fresh_stories} USING (story_id)
WHERE seconds < 100
GROUP BY story_id
