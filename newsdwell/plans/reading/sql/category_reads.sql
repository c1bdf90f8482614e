WITH reads AS (
    SELECT device_id, story_id, max(time_spent) AS seconds, min(card_position) AS card_position,
           max(event_timestamp) AS last_ms,
           list_distinct([lower(entry) FOR entry IN flatten(list(coalesce(categories, [])))]) AS seen
    FROM ${english_views}
    WHERE event_date BETWEEN '2024-03-21' AND '2024-03-27'
      AND story_id IN (SELECT story_id FROM ${eligible_articles})
    GROUP BY device_id, story_id
)
SELECT device_id, story_id, unnest(CASE WHEN len(seen) = 0 THEN [''] ELSE seen END) AS category,
       seconds, card_position, last_ms,
       hour(epoch_ms(last_ms))::INTEGER AS hour_of_day,
       (hour(epoch_ms(last_ms)) // 6)::INTEGER AS quarter_of_day,
       (dayofweek(epoch_ms(last_ms)) + 1)::INTEGER AS day_of_week,
       (dayname(epoch_ms(last_ms)) IN ('Friday', 'Saturday'))::INTEGER AS is_weekend
FROM reads
WHERE seconds < 100 AND card_position BETWEEN 0 AND 200
