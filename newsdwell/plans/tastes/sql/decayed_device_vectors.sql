WITH reads AS (
    SELECT device_id, story_id, max(time_spent) AS seconds, max(event_timestamp) AS last_ms
    FROM ${english_views}
    WHERE event_timestamp >= epoch_ms(TIMESTAMP '2024-03-21 12:00:00')
      AND event_timestamp < epoch_ms(TIMESTAMP '2024-03-28 12:00:00')
      AND story_id IN (SELECT story_id FROM ${eligible_articles})
    GROUP BY ALL
    HAVING seconds < 100
), weighted AS (
    SELECT *, (seconds - median(seconds) OVER (PARTITION BY device_id))
              * exp((last_ms - max(last_ms) OVER ()) / 864000000) AS weight
    FROM reads
), sums AS (
    SELECT device_id, dimension, count(*) AS read_count, sum(weight * element) AS total, sum(weight) AS total_weight
    FROM weighted JOIN ${story_vector_elements} USING (story_id)
    GROUP BY ALL
)
SELECT device_id, read_count,
       list(total / total_weight ORDER BY dimension) FILTER (abs(total_weight) > 1e-9) AS embedding
FROM sums
GROUP BY ALL
