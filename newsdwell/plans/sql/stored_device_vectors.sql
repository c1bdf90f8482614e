SELECT device_id, embedding FROM device_store
WHERE device_id <> '' AND len(embedding) = 50 AND len([x FOR x IN embedding IF isfinite(x)]) = 50
