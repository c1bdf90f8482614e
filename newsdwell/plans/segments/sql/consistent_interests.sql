WITH periods AS (
    SELECT device_id, category, (event_date - DATE '2024-02-27') // 10 AS period,
           CASE WHEN sum(short_views) > 0 THEN sum(time_spent) / sum(short_views) END AS per_view
    FROM ${canonical_counters}
    WHERE is_house AND event_date BETWEEN '2024-02-27' AND '2024-03-27'
    GROUP BY ALL
), pairs AS (
    SELECT device_id, category, max(per_view) FILTER (period = 0) AS b1, max(per_view) FILTER (period = 1) AS b2,
           max(per_view) FILTER (period = 2) AS b3
    FROM periods
    GROUP BY ALL
), compared AS (
    SELECT *, [round(abs(b1 - b2) / b1, 9), round(abs(b1 - b3) / b1, 9), round(abs(b3 - b2) / b2, 9)] AS changes
    FROM pairs
    WHERE b1 > 0 AND b2 > 0 AND b3 IS NOT NULL
)
SELECT device_id, category, power_user_flg, b1, b2, b3, cbrt(b1 * b2 * b3) AS geo_mean
FROM compared LEFT JOIN ${master_rows} USING (device_id)
WHERE list_max(changes) <= 0.6 AND list_min(changes) <= 0.3
