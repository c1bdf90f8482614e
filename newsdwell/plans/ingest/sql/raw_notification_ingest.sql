SELECT folder_date, device_id, story_id,
       max(time_spent) AS seconds,
       greatest(count(*) FILTER (NOT is_open), count(*) FILTER (is_open)) AS shown,
       count(*) FILTER (is_open) AS opened
FROM ${flat_notifications}
GROUP BY ALL
