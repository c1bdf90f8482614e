WITH audiences AS (
    SELECT power_user_flg, category, list(device_id) AS members
    FROM ${consistent_interests}
    WHERE power_user_flg IN ('power', 'non-power')
    GROUP BY ALL
)
SELECT power_user_flg, one.category, other.category AS other_category,
       len(list_intersect(one.members, other.members)) AS shared_devices
FROM audiences AS one JOIN audiences AS other USING (power_user_flg)
