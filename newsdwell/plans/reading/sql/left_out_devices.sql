SELECT device_id, '2024_03_28' AS left_out_date,
       device_id IN (SELECT device_id FROM ${history_reads}) AS had_reads
FROM device_store
WHERE device_id NOT IN (SELECT device_id FROM ${engaged_reads})
