SELECT period_name, device_id, story_id, (opened >= 1)::INTEGER AS label,
       device_side.embedding || story_side.embedding AS features
FROM ${notification_counts}
JOIN ${stored_device_vectors} AS device_side USING (device_id)
JOIN ${story_vectors} AS story_side USING (story_id)
WHERE period_name <> 'history' AND opened IS NOT NULL
