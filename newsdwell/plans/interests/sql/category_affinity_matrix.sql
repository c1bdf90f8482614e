WITH weights AS ${interest_weights}, anchors AS (
    SELECT device_id, score_month,
           unnest(coalesce(list(category) FILTER (interest_rank = 10), ['not_interested'])) AS anchor
    FROM weights
    GROUP BY device_id, score_month
), cells AS (
    SELECT *, unnest((SELECT list(category) FROM ${core_categories})) AS category FROM anchors
)
SELECT score_month, anchor, category, count(*) AS anchor_devices, avg(coalesce(weight, 0)) AS mean_weight
FROM cells LEFT JOIN weights USING (device_id, score_month, category)
GROUP BY ALL
