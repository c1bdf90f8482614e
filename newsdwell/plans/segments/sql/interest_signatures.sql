WITH signed AS (
    SELECT device_id, power_user_flg, list(category ORDER BY category) AS categories,
           count(*)::INTEGER AS category_count, string_agg(category || '_', '' ORDER BY category) AS signature
    FROM ${consistent_interests} JOIN ${core_categories} USING (category)
    WHERE power_user_flg IN ('power', 'non-power') AND category <> 'science'
    GROUP BY device_id, power_user_flg
)
SELECT *, count(*) OVER (PARTITION BY power_user_flg, signature) AS group_size FROM signed
