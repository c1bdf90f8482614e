SELECT device_id, count(DISTINCT event_date) AS days_active,
       100 * percent_rank() OVER (ORDER BY count(DISTINCT event_date)) AS days_active_percentile
FROM category_trend
WHERE event_date BETWEEN '2024-03-01' AND '2024-03-31' AND device_id <> '' AND short_views >= 1
GROUP BY device_id
