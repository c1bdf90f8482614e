WITH parsed AS (
    SELECT device_id, hash_id, event_timestamp, try_cast(custom_field2 AS DOUBLE) AS video_length,
           try_cast(custom_field3 AS DOUBLE) AS watched
    FROM other_events
    WHERE event_name = 'Video Ended' AND device_id <> ''
), numbered AS (
    SELECT *, watched / video_length AS view_ratio,
           row_number() OVER (PARTITION BY device_id
                              ORDER BY event_timestamp DESC NULLS LAST, hash_id NULLS LAST,
                                       watched, video_length) AS place
    FROM parsed
    WHERE video_length >= 5 AND watched <= 600 AND isfinite(video_length) AND isfinite(watched)
)
SELECT device_id, hash_id, event_timestamp, watched, view_ratio,
       avg(watched) OVER own AS avg_watched, stddev_pop(watched) OVER own AS std_watched,
       CASE WHEN stddev_pop(view_ratio) OVER own < 1e-9 THEN avg(view_ratio) OVER own
            ELSE (view_ratio - avg(view_ratio) OVER own) / stddev_pop(view_ratio) OVER own END AS view_score,
       CASE WHEN 100 * place <= 15 * count(*) OVER own THEN place::INTEGER END AS recent_rank
FROM numbered
WINDOW own AS (PARTITION BY device_id)
