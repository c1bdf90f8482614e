SELECT story_id, cluster_id, count(*) AS device_count, sum(opened)::BIGINT AS opened, sum(shown)::BIGINT AS shown,
       CASE WHEN sum(shown) > 1 THEN sum(opened) / sum(shown) END AS open_rate
FROM ${stream_notification_counts} JOIN device_store USING (device_id)
WHERE cluster_id IS NOT NULL
GROUP BY story_id, cluster_id
