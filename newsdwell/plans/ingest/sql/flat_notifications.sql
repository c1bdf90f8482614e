SELECT *, lower(event_name) = 'notification opened' AS is_open
FROM ${flat_events}
WHERE lower(event_name) IN ('notification shown', 'notification opened')
