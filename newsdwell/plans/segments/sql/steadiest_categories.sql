WITH activity AS (
    SELECT device_id, count(DISTINCT event_date) AS days_active
    FROM category_trend
    WHERE event_date BETWEEN '2024-02-27' AND '2024-03-27' AND short_views >= 1
    GROUP BY device_id
)
SELECT device_id, category, days_active, round(abs(b1 - b2) / b1, 9) AS change, geo_mean,
       (row_number() OVER (PARTITION BY device_id ORDER BY change, category))::INTEGER AS place
FROM ${consistent_interests} JOIN activity USING (device_id)
WHERE power_user_flg = 'power' AND days_active > 20
QUALIFY place <= 3
