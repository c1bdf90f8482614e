SELECT event_date,
       CASE WHEN platform = 'ANDROID' THEN 'ANDROID' ELSE 'IOS' END AS platform_group,
       CASE WHEN tenant IN ('hi', 'HINDI', 'Hindi', 'hindi') THEN 'hi' ELSE 'en' END AS app_language,
       count(*) AS views,
       count(*) FILTER (feed_category IN ('My Feed', 'All News')) AS feed_views,
       count(DISTINCT nullif(device_id, '')) AS devices,
       sum(time_spent) AS seconds
FROM front_events
WHERE event_date BETWEEN '2024-03-12' AND '2024-03-27' AND event_date <> '2024-03-17'
  AND app_name NOT IN ('mini', 'lite') AND platform IS NOT NULL AND tenant IS NOT NULL
GROUP BY ALL
