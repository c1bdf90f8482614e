SELECT device_id, days_active
FROM ${activity_percentiles} JOIN ${master_rows} USING (device_id)
WHERE platform = 'ANDROID' AND tenant = 'en'
  AND device_id NOT IN (SELECT device_id FROM device_store WHERE len(category_group) > 0)
