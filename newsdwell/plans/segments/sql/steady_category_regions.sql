WITH regions AS (
    SELECT power_user_flg, list(category ORDER BY category) AS categories
    FROM ${consistent_interests}
    WHERE power_user_flg IN ('power', 'non-power') AND category IN ('national', 'entertainment', 'world', 'sports')
    GROUP BY device_id, power_user_flg
)
SELECT power_user_flg, categories, count(*) AS device_count FROM regions GROUP BY ALL
