WITH sums AS (
    SELECT device_id, category,
           CASE WHEN created_at < '2020-04-01' THEN 'before_apr_2020' ELSE power_user_flg END AS power_user_flg,
           sum(short_views)::BIGINT AS short_views, sum(time_spent) AS time_spent,
           sum(full_story_time) AS full_story_time, sum(notif_open)::BIGINT AS notif_open,
           sum(notif_shown)::BIGINT AS notif_shown, sum(bookmarked)::BIGINT AS bookmarked,
           sum(shared)::BIGINT AS shared, sum(back_views)::BIGINT AS back_views
    FROM ${canonical_counters} JOIN ${master_rows} USING (device_id)
    WHERE event_date BETWEEN '2024-03-01' AND '2024-03-31'
    GROUP BY ALL
), ratios AS (
    SELECT *, (sum(short_views) OVER (PARTITION BY device_id))::BIGINT AS total_views,
           100 * notif_open / nullif(notif_shown, 0) AS open_pct,
           100 * back_views / nullif(short_views, 0) AS back_pct,
           time_spent / nullif(short_views, 0) AS avg_time_spent
    FROM sums
)
SELECT *, avg_time_spent / nullif(sum(avg_time_spent) OVER (PARTITION BY device_id), 0) AS time_share FROM ratios
