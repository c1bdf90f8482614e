WITH reads AS (
    SELECT if(event_date < '2024-03-20', DATE '2024-03-20', DATE '2024-03-27') AS run_day,
           device_id, story_id, cluster_id, max(time_spent) AS seconds
    FROM ${english_views} JOIN device_store USING (device_id)
    WHERE event_date BETWEEN '2024-03-13' AND '2024-03-26' AND time_spent IS NOT NULL AND cluster_id IS NOT NULL
    GROUP BY ALL
)
SELECT story_id, cluster_id, sum(seconds) AS total_seconds, count(*) AS read_count,
       min(run_day) OVER (PARTITION BY story_id) AS created_on, run_day AS updated_on
FROM reads
GROUP BY run_day, story_id, cluster_id
QUALIFY run_day = max(run_day) OVER (PARTITION BY story_id)
