WITH clocks AS (
    SELECT *, event_timestamp::HUGEINT * if(event_timestamp < 15000000000, 1000, 1) AS ms
    FROM front_events
    WHERE device_id <> '' AND app_name NOT IN ('mini', 'lite')
), dated AS (
    SELECT device_id,
           CASE WHEN ms >= epoch_ms((event_date - 10)::TIMESTAMP) AND ms < epoch_ms((event_date + 1)::TIMESTAMP)
                THEN epoch_ms(ms::BIGINT)::DATE END AS read_on
    FROM clocks
)
SELECT device_id, count(*) AS views, count(*) - count(read_on) AS implausible_views,
       min(read_on) AS first_day, max(read_on) AS last_day,
       strftime(first_day, '%Y/%m') AS first_month, (last_day - first_day)::INTEGER AS span_days,
       span_days // 30 AS span_months
FROM dated
GROUP BY device_id
