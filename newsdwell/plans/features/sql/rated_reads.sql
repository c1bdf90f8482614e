SELECT featured.* EXCLUDE (read_no, hr_since_publish), seconds - dev_d AS deviation,
       coalesce(seconds - dev_d >= -1e-9, false)::DOUBLE AS rating,
       device_side.embedding AS device_embedding, story_side.embedding AS story_embedding
FROM ${event_features} AS featured
JOIN ${deviation_device_vectors} AS device_side USING (device_id)
JOIN ${story_vectors} AS story_side USING (story_id)
