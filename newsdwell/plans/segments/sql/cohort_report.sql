SELECT cohort, count(*) AS mau, sum(views)::BIGINT AS views, avg(active_days) AS avg_active_days,
       count(*) FILTER (is_new) AS new_devices,
       coalesce(sum(views) FILTER (is_new), 0)::BIGINT AS new_views,
       100 * count(*) FILTER (power_user_flg = 'power') / count(*) AS power_pct,
       100 * count(*) FILTER (attributed_at IS NULL) / count(*) AS organic_pct,
       100 * count(*) FILTER (active_days >= 21) / count(*) AS loyal_pct
FROM (SELECT *, created_at::DATE BETWEEN '2024-02-27' AND '2024-03-27' AS is_new FROM ${cohort_members})
GROUP BY cohort
