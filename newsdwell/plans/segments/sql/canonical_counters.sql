SELECT * REPLACE (CASE WHEN category = 'कोरोना_वायरस' THEN 'coronavirus' ELSE lower(category) END AS category),
       upper(coalesce(app_name, '')) IN ('', 'UNKNOWN', 'HOUSE') AS is_house
FROM category_trend
WHERE device_id <> '' AND category IS NOT NULL
