WITH merged AS (
    SELECT logged.* REPLACE (coalesce(staged.similar_group_id, logged.hash_id) AS hash_id), staged.video_seconds
    FROM ${unified_event_log} AS logged
    LEFT JOIN ${article_catalog} AS staged ON staged.hash_id = logged.hash_id
    WHERE event_timestamp < epoch_ms(TIMESTAMP '2024-03-27 18:30:00')
      AND event_timestamp >= CASE event_date WHEN DATE '2024-03-27' THEN epoch_ms(TIMESTAMP '2023-06-27')
                                             WHEN DATE '2024-03-26' THEN epoch_ms(TIMESTAMP '2024-03-26 18:30:00') END
)
SELECT device_id, event_type, event_timestamp, hash_id, feed_category, card_position, time_spent, author,
       search_term, platform, app_version, os_version, device_model, network_type, locality,
       country_code AS country, state_name AS state, district_name AS district, traffic_source,
       video_watch_duration, video_seconds AS video_duration
FROM merged
LEFT JOIN articles USING (hash_id)
LEFT JOIN (SELECT DISTINCT district_code, district_name, state_name FROM districts) USING (district_code)
