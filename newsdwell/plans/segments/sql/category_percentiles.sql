WITH sums AS (
    SELECT device_id, category, sum(short_views)::BIGINT AS short_views,
           (sum(sum(short_views)) OVER (PARTITION BY device_id))::BIGINT AS total_views,
           sum(time_spent) / nullif(sum(short_views), 0) AS avg_time_spent
    FROM ${canonical_counters}
    WHERE is_house AND event_date BETWEEN '2024-02-26' AND '2024-03-27'
    GROUP BY device_id, category
), among_peers AS (
    SELECT device_id, category, power_user_flg, short_views, total_views, avg_time_spent,
           percent_rank() OVER (PARTITION BY power_user_flg, category, total_views > 50
                                ORDER BY round(avg_time_spent, 9) NULLS FIRST) AS category_percentile
    FROM sums LEFT JOIN ${master_rows} USING (device_id)
)
SELECT *, percent_rank() OVER (own ORDER BY category_percentile) AS time_rank,
       percent_rank() OVER (own ORDER BY short_views NULLS FIRST) AS view_rank
FROM among_peers
WINDOW own AS (PARTITION BY device_id, coalesce(short_views, 0) >= 1)
