WITH reads AS ${recent_reads}, story_categories AS (
    SELECT DISTINCT story_id, unnest(categories) AS category FROM ${story_articles}
), entity_reads AS (
    SELECT 'device' AS kind, device_id AS entity, seconds, last_ms FROM reads
    UNION ALL
    SELECT 'story', story_id, seconds, last_ms FROM reads
    UNION ALL
    SELECT 'category', category, seconds, last_ms FROM reads JOIN story_categories USING (story_id)
    WHERE category IN ('national', 'entertainment', 'sports', 'technology', 'world', 'business', 'politics', 'startup')
), medians AS (
    SELECT kind, entity, grain, list_distinct([0, slot]) AS slots, median(seconds) AS middle
    FROM entity_reads JOIN ${time_buckets} ON start_ms <= last_ms AND last_ms < end_ms
    GROUP BY kind, entity, grain, instance, slot
)
SELECT kind, entity, grain, slot, avg(middle) AS avg_median, count(*) AS instances
FROM (SELECT *, unnest(slots) AS slot FROM medians)
GROUP BY ALL
