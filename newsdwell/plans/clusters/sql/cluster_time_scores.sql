SELECT story_id, cluster_id, sum(seconds) AS total_seconds, count(*) AS read_count,
       CASE WHEN count(*) > 1 THEN avg(seconds) END AS score
FROM ${engaged_reads} JOIN device_store USING (device_id)
WHERE cluster_id IS NOT NULL
GROUP BY story_id, cluster_id
