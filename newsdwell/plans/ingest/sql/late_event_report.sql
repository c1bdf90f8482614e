WITH arrivals AS (
    SELECT 'front_events' AS source, event_date, event_timestamp FROM front_events
    UNION ALL
    SELECT 'other_events', event_date, event_timestamp FROM other_events
), clocks AS (
    SELECT *, event_timestamp::HUGEINT * CASE WHEN event_timestamp < 15000000000 THEN 1000 ELSE 1 END AS ms
    FROM arrivals
), real_clocks AS (
    SELECT *, CASE WHEN ms BETWEEN -62135596800000 AND 253402300799999 THEN ms ELSE 0 END AS real_ms
    FROM clocks
)
SELECT source, event_date,
       (event_date - epoch_ms(real_ms::BIGINT)::DATE)::INTEGER AS lag_days,
       count(*) AS event_count,
       count(*) FILTER (event_timestamp < 15000000000) AS in_seconds
FROM real_clocks
GROUP BY ALL
