SELECT 'device_time_medians' AS output_name, count(*) AS row_count FROM ${device_time_medians}
UNION ALL
SELECT 'story_time_medians', count(*) FROM ${story_time_medians}
UNION ALL
SELECT 'deviation_device_vectors', count(*) FROM ${deviation_device_vectors}
UNION ALL
SELECT 'event_features', count(*) FROM ${event_features}
UNION ALL
SELECT 'device_feature_publish', count(*) FROM ${device_feature_publish}
UNION ALL
SELECT 'story_feature_publish', count(*) FROM ${story_feature_publish}
