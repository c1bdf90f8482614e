SELECT CASE WHEN event_date <= '2024-03-10' THEN 'history'
            WHEN event_date <= '2024-03-21' THEN 'train' ELSE 'test' END AS period_name,
       device_id, story_id,
       max(time_spent) AS seconds,
       CASE WHEN sum(notification_shown) < sum(notification_opened) THEN sum(notification_opened)
            ELSE sum(notification_shown) END::BIGINT AS shown,
       sum(notification_opened)::BIGINT AS opened
FROM ${english_notifications}
WHERE event_date BETWEEN '2024-02-10' AND '2024-03-28'
  AND story_id IN (SELECT story_id FROM ${eligible_articles})
GROUP BY ALL
