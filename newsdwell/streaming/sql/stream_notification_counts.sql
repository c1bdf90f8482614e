SELECT device_id, story_id,
       greatest(count(*) FILTER (NOT is_open), count(*) FILTER (is_open)) AS shown,
       count(*) FILTER (is_open) AS opened,
       max(time_spent) AS seconds
FROM ${flat_notifications}
GROUP BY ALL
