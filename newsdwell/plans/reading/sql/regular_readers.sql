SELECT device_id, count(*) AS read_count,
       CASE WHEN count(*) <= 144 THEN 'light' WHEN count(*) >= 9630 THEN 'excessive' ELSE 'regular' END
           AS reader_class
FROM ${history_reads}
WHERE seconds < 100
GROUP BY device_id
