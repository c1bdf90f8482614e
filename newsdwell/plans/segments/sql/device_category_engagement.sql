WITH touches AS (
    SELECT device_id, hash_id, event_date, 'view' AS kind, time_spent FROM ${house_views}
    UNION ALL
    SELECT device_id, hash_id, event_date, event_name, NULL FROM ${house_other_events}
    WHERE event_name IN ('Notification Shown', 'Notification Opened')
), entries AS (
    SELECT hash_id, replace(unnest(categories), ' ', '') AS category FROM articles
)
SELECT device_id, category, count(*) FILTER (kind = 'view') AS views, coalesce(sum(time_spent), 0) AS seconds,
       count(*) FILTER (kind = 'Notification Shown') AS shown, count(*) FILTER (kind = 'Notification Opened') AS opened
FROM touches JOIN entries USING (hash_id) JOIN ${core_categories} USING (category)
WHERE event_date BETWEEN '2024-02-27' AND '2024-03-27' AND device_id <> ''
GROUP BY ALL
