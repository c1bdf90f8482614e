SELECT * FROM other_events WHERE upper(coalesce(app_name, '')) IN ('', 'UNKNOWN', 'HOUSE')
