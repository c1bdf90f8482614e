WITH today AS (
    SELECT device_id, story_id, sum(time_spent) AS seconds, max(event_timestamp) AS last_ms,
           (row_number() OVER (PARTITION BY device_id ORDER BY max(event_timestamp), story_id))::INTEGER AS read_no
    FROM ${recent_views}
    WHERE event_date >= '2024-03-27'
    GROUP BY device_id, story_id
    HAVING seconds < 100
       AND last_ms >= epoch_ms(TIMESTAMP '2024-03-27 18:30:00') AND last_ms < epoch_ms(TIMESTAMP '2024-03-28 18:30:00')
), sides AS (
    SELECT *, unnest(['device', 'story']) AS kind, unnest([device_id, story_id]) AS entity
    FROM today JOIN ${time_buckets} ON start_ms <= last_ms AND last_ms < end_ms
), features AS (
    SELECT device_id, story_id,
           max(avg_median) FILTER (kind = 'device' AND times.grain = 'D' AND times.slot = 0) AS dev_d,
           max(avg_median) FILTER (kind = 'device' AND times.grain = 'QD' AND times.slot > 0) AS dev_qd_slot,
           max(avg_median) FILTER (kind = 'device' AND times.grain = 'DW' AND times.slot > 0) AS dev_dw_slot,
           max(avg_median) FILTER (kind = 'device' AND times.grain = 'HD' AND times.slot > 0) AS dev_hd_slot,
           max(avg_median) FILTER (kind = 'device' AND times.grain = 'QD' AND times.slot = 0) AS dev_qd,
           max(avg_median) FILTER (kind = 'device' AND times.grain = 'HD' AND times.slot = 0) AS dev_hd,
           max(avg_median) FILTER (kind = 'device' AND times.grain = 'DW' AND times.slot = 0) AS dev_dw,
           max(avg_median) FILTER (kind = 'device' AND times.grain = 'WND' AND times.slot = 0) AS dev_wnd,
           max(avg_median) FILTER (kind = 'story' AND times.grain = 'D' AND times.slot = 0) AS story_d,
           max(avg_median) FILTER (kind = 'story' AND times.grain = 'QD' AND times.slot > 0) AS story_qd_slot,
           max(avg_median) FILTER (kind = 'story' AND times.grain = 'DW' AND times.slot > 0) AS story_dw_slot,
           max(avg_median) FILTER (kind = 'story' AND times.grain = 'HD' AND times.slot > 0) AS story_hd_slot,
           max(avg_median) FILTER (kind = 'story' AND times.grain = 'QD' AND times.slot = 0) AS story_qd,
           max(avg_median) FILTER (kind = 'story' AND times.grain = 'HD' AND times.slot = 0) AS story_hd,
           max(avg_median) FILTER (kind = 'story' AND times.grain = 'DW' AND times.slot = 0) AS story_dw,
           max(avg_median) FILTER (kind = 'story' AND times.grain = 'WND' AND times.slot = 0) AS story_wnd
    FROM sides JOIN ${time_medians} AS times USING (kind, entity, grain)
    WHERE times.slot IN (0, sides.slot)
    GROUP BY device_id, story_id
), ages AS (
    SELECT story_id,
           date_diff('microsecond', max(created_at), TIMESTAMP '2024-03-28 12:00:00') // 3600000000 AS hr_since_publish
    FROM ${story_articles}
    GROUP BY story_id
)
SELECT * FROM today LEFT JOIN features USING (device_id, story_id) LEFT JOIN ages USING (story_id)
