WITH verdicts AS (
    SELECT device_id, lower(topic_tag) AS category, color, event_timestamp,
           count(*) OVER (PARTITION BY device_id, lower(topic_tag), color) AS times_given
    FROM other_events
    WHERE lower(event_name) = 'relevancy option selected' AND device_id <> '' AND topic_tag IS NOT NULL
      AND event_timestamp >= epoch_ms(TIMESTAMP '2024-02-29 18:30:00')
      AND event_timestamp < epoch_ms(TIMESTAMP '2024-03-31 18:30:00')
)
SELECT device_id, category,
       list(color ORDER BY times_given DESC, color NULLS LAST)[1] AS top_color,
       max(times_given) AS top_count,
       list(color ORDER BY event_timestamp DESC, color NULLS LAST)[1] AS latest_color
FROM verdicts
GROUP BY ALL
