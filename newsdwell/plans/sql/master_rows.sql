SELECT * FROM devices WHERE app_name = 'house' AND device_id <> ''
