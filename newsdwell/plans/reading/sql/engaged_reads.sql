SELECT device_id, story_id, seconds, prior_seconds / prior_count AS prior_mean
FROM (
    SELECT *, 7 + sum(seconds) OVER story AS prior_seconds, 1 + count(*) OVER story AS prior_count
    FROM ${history_reads}
    WINDOW story AS (PARTITION BY story_id)
)
WHERE seconds * prior_count > 2.5 * prior_seconds
