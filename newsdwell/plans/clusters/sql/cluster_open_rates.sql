WITH pairs AS (
    SELECT device_id, story_id, sum(notification_opened) AS opens,
           if(sum(notification_shown) < opens, opens, sum(notification_shown)) AS showings
    FROM ${english_notifications}
    WHERE event_date BETWEEN '2024-03-20' AND '2024-03-27'
    GROUP BY device_id, story_id
    UNION ALL
    SELECT device_id, story_id, opened, shown FROM ${raw_notification_ingest} WHERE folder_date = '2024-03-28'
)
SELECT story_id, cluster_id, count(*) AS pair_count,
       coalesce(sum(opens), 0)::BIGINT AS opened, coalesce(sum(showings), 0)::BIGINT AS shown,
       CASE WHEN shown > 1 THEN opened / shown END AS open_rate
FROM pairs JOIN device_store USING (device_id)
WHERE cluster_id IS NOT NULL
  AND story_id IN (SELECT story_id FROM ${eligible_articles}
                   WHERE created_at > '2024-03-20 12:00:00' AND created_at < '2024-03-28 12:00:00')
GROUP BY story_id, cluster_id
