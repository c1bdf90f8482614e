SELECT 'event' AS dataset, DATE '2024-03-27' AS export_day, count(*) AS row_count FROM ${daily_event_export}
UNION ALL
SELECT 'content', DATE '2024-03-27', count(*) FROM ${daily_content_export}
UNION ALL
SELECT 'user', DATE '2024-03-27', count(*) FROM ${daily_user_export}
UNION ALL
SELECT 'event', DATE '2024-03-20', count(*)
FROM ${unified_event_log}
LEFT JOIN (SELECT DISTINCT district_code, district_name, state_name FROM districts) USING (district_code)
WHERE event_timestamp < epoch_ms(TIMESTAMP '2024-03-20 18:30:00')
  AND event_timestamp >= CASE event_date WHEN DATE '2024-03-20' THEN epoch_ms(TIMESTAMP '2023-06-27')
                                         WHEN DATE '2024-03-19' THEN epoch_ms(TIMESTAMP '2024-03-19 18:30:00') END
