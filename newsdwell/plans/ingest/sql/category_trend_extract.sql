SELECT * FROM category_trend
WHERE event_date BETWEEN '2024-03-01' AND '2024-03-11' AND short_views >= 1
  AND upper(coalesce(app_name, 'unknown')) IN ('UNKNOWN', 'HOUSE')
