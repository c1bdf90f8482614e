WITH days (as_of) AS (
    VALUES (DATE '2024-03-26'), (DATE '2024-03-27'), (DATE '2024-03-28')
), reads AS (
    SELECT as_of, device_id, story_id, max(time_spent) AS seconds
    FROM ${english_views} JOIN days ON event_date BETWEEN as_of - 41 AND as_of - 1
    GROUP BY ALL
    UNION ALL
    SELECT folder_date, device_id, story_id, seconds FROM ${raw_view_ingest}
), current_stories AS (
    SELECT DISTINCT as_of, story_id
    FROM ${eligible_articles} JOIN days ON created_at > as_of - 41 AND created_at < as_of
), engaged AS (
    SELECT * FROM reads JOIN current_stories USING (as_of, story_id)
    WINDOW story AS (PARTITION BY as_of, story_id)
    QUALIFY seconds * (1 + count(*) OVER story) > 2.5 * (7 + sum(seconds) OVER story)
), rarity AS (
    SELECT as_of, story_id, ln(count(*) OVER (PARTITION BY as_of) / count(DISTINCT device_id)) AS idf
    FROM engaged
    GROUP BY as_of, story_id
), means AS (
    SELECT as_of, device_id, dimension, count(*) AS read_count, avg(idf * element) AS mean
    FROM engaged JOIN rarity USING (as_of, story_id) JOIN ${story_vector_elements} USING (story_id)
    GROUP BY ALL
)
SELECT as_of, device_id, read_count, list(mean ORDER BY dimension) AS embedding FROM means GROUP BY ALL
