WITH opens AS (
    SELECT device_id, count(DISTINCT event_date) AS days_active,
           nullif(count(DISTINCT event_date) FILTER (event_date >= '2024-03-21'), 0) AS days_active_7
    FROM ${house_other_events}
    WHERE event_name = 'App Opened' AND event_date BETWEEN '2024-02-26' AND '2024-03-27'
    GROUP BY device_id
), joined AS (
    SELECT device_id, category, platform, tenant, short_views, time_rank, view_rank, usage_rank, depth,
           days_active, days_active_7, (usage_rank + time_rank) / 2 AS length_rank
    FROM ${category_percentiles}
    LEFT JOIN ${session_depth_usage} USING (device_id, category)
    LEFT JOIN ${master_rows} USING (device_id)
    LEFT JOIN opens USING (device_id)
    WHERE device_id NOT IN ('000000000000000', '00000000')
)
SELECT * EXCLUDE (length_rank), (length_rank + view_rank) / 2 AS mean_score, length_rank * view_rank AS product_score,
       sqrt((length_rank * length_rank + view_rank * view_rank) / 2) AS rms_score
FROM joined
