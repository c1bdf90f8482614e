SELECT device_id, coalesce(offered, cluster_id) AS cluster_id,
       if(is_written, epoch_ms(TIMESTAMP '2024-03-28 12:00:00'), updated_ms) AS updated_ms, is_written
FROM (
    SELECT *, offered IS NOT NULL AND offered IS DISTINCT FROM cluster_id AS is_written
    FROM device_store
    LEFT JOIN (SELECT fresh_cluster_id, cluster_id AS offered FROM ${cluster_relabel}) USING (fresh_cluster_id)
)
