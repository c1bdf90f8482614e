WITH verdicts AS (
    SELECT device_id, lower(entry.tag_id) AS topic, upper(entry.color) AS color, entry.sync_time
    FROM (SELECT device_id, unnest(relevancy) AS entry FROM device_profiles)
    WHERE entry.tag_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY device_id, topic
                               ORDER BY entry.sync_time DESC NULLS LAST, color NULLS LAST) = 1
), topics AS (
    SELECT device_id,
           list(topic ORDER BY sync_time DESC NULLS LAST, topic) FILTER (color = 'RED') AS red,
           list(topic ORDER BY sync_time DESC NULLS LAST, topic) FILTER (color = 'YELLOW') AS yellow,
           list(topic ORDER BY sync_time DESC NULLS LAST, topic) FILTER (color = 'GREEN') AS green
    FROM verdicts
    GROUP BY device_id
), places AS (
    SELECT device_id,
           [code FOR code IN [sub_district_code, district_code, state_code] IF trim(code, ' ') <> ''][1] AS place
    FROM device_profiles
    WHERE app_name = 'house'
)
SELECT device_id, group_code, platform, tenant, os_version, device_model, network_type, sub_admin_area,
       coalesce(place, district) AS district,
       epoch_us(created_at) // 1000 AS created_ms,
       epoch_us(last_active_at) // 1000 AS last_active_ms,
       CASE WHEN regexp_full_match(app_updated_at, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
            THEN epoch_ms(try_strptime(app_updated_at, '%Y-%m-%d %H:%M:%S')) END AS app_updated_ms,
       red, yellow, green
FROM ${master_rows} LEFT JOIN places USING (device_id) LEFT JOIN topics USING (device_id)
WHERE created_at < '2024-03-27 18:30:00'
