SELECT device_id,
       CASE WHEN story_count IS NULL THEN 'kept' WHEN was_stored THEN 'updated' ELSE 'inserted' END AS change_kind,
       coalesce(fresh.embedding, sound.embedding) AS embedding, cluster_id, created_ms
FROM (SELECT device_id, cluster_id, created_ms, true AS was_stored FROM device_store)
FULL JOIN ${notification_device_vectors} AS fresh USING (device_id)
LEFT JOIN ${stored_device_vectors} AS sound USING (device_id)
