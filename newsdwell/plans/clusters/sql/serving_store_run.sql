WITH published AS MATERIALIZED (SELECT device_id, cluster_id FROM ${cluster_membership_upsert})
SELECT * FROM (
    WITH device_store AS (SELECT * FROM published)
    SELECT story_id, cluster_id, total_seconds, read_count, score, opened, shown, open_rate
    FROM ${cluster_time_scores} FULL JOIN ${cluster_open_rates} USING (story_id, cluster_id)
)
