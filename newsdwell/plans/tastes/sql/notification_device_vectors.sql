WITH opens AS (
    SELECT device_id, story_id FROM ${notification_counts} WHERE period_name = 'history' AND opened > 0
), rarity AS (
    SELECT story_id, ln(count(*) OVER () / count(*)) AS idf FROM opens GROUP BY story_id
), means AS (
    SELECT device_id, dimension, count(*) AS story_count, avg(idf * element) AS mean
    FROM opens JOIN rarity USING (story_id) JOIN ${story_vector_elements} USING (story_id)
    GROUP BY ALL
)
SELECT device_id, story_count, list(mean ORDER BY dimension) AS embedding FROM means GROUP BY ALL
