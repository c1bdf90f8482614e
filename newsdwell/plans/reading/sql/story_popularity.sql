WITH priors AS (
    SELECT story_id, 7 + coalesce(sum(seconds), 0) AS prior_seconds, 1 + count(device_id) AS prior_count
    FROM (SELECT DISTINCT story_id FROM ${eligible_articles})
    LEFT JOIN ${history_reads} USING (story_id)
    GROUP BY story_id
), engaged AS (
    SELECT story_id, count(*) AS readers FROM ${engaged_reads} GROUP BY story_id
)
SELECT story_id, prior_seconds, prior_count, prior_seconds / prior_count AS prior_mean,
       coalesce(readers, 0) AS engaged_devices, ln((SELECT count(*) FROM engaged) / readers) AS idf
FROM priors LEFT JOIN engaged USING (story_id)
