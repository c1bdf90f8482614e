WITH activity AS (
    SELECT device_id, count(*) AS views, count(DISTINCT event_date) AS active_days
    FROM ${house_views}
    WHERE event_name = 'TimeSpent-Front' AND event_date BETWEEN '2024-02-27' AND '2024-03-27'
    GROUP BY device_id
), favorites AS (
    SELECT device_id, category FROM ${interest_ranks} JOIN ${core_categories} USING (category)
    WHERE score_month = '2024-01-01' AND interest_rank = 10
)
SELECT * EXCLUDE (category), coalesce(category, 'not_clustered_in_top10') AS cohort
FROM activity JOIN ${master_rows} USING (device_id) LEFT JOIN favorites USING (device_id)
WHERE upper(platform) = 'ANDROID' AND tenant = 'en'
