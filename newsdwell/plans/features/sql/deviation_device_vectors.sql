WITH weighted AS (
    SELECT *, seconds - median(seconds) OVER (PARTITION BY device_id) AS weight FROM ${recent_reads}
), sums AS (
    SELECT device_id, dimension, sum(weight * element) AS total, sum(weight) AS total_weight
    FROM weighted JOIN ${story_vector_elements} USING (story_id)
    GROUP BY ALL
)
SELECT device_id, list(total / if(abs(total_weight) <= 1e-9, 1, total_weight) ORDER BY dimension) AS embedding,
       max(total_weight) AS total_weight, group_code
FROM sums LEFT JOIN ${master_rows} USING (device_id)
GROUP BY device_id, group_code
