WITH population AS (
    SELECT DISTINCT device_id FROM ${canonical_counters}
    WHERE is_house AND event_date BETWEEN '2024-02-27' AND '2024-03-27'
), breadth AS (
    SELECT device_id, count(category)::INTEGER AS category_count
    FROM population LEFT JOIN ${consistent_interests} USING (device_id)
    GROUP BY device_id
)
SELECT coalesce(power_user_flg, 'unknown') AS user_class, category_count, count(*) AS device_count
FROM breadth LEFT JOIN ${master_rows} USING (device_id)
GROUP BY ALL
