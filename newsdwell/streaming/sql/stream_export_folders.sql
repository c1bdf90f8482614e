WITH dated AS (
    SELECT *, CASE WHEN event_timestamp >= epoch_ms(TIMESTAMP '2023-06-27')
                    AND event_timestamp < epoch_ms(event_date + 1 + INTERVAL '18 hours 30 minutes')
                   THEN (epoch_ms(event_timestamp) + INTERVAL '5 hours 30 minutes')::DATE END AS ist_day
    FROM ${house_views}
    WHERE event_name = 'TimeSpent-Front'
)
SELECT if(ist_day IS NULL, 'rejected', strftime(greatest(event_date, ist_day), '%Y/%m/%d')) AS folder_name,
       count(*) AS row_count, count(*) FILTER (ist_day < event_date) AS late_count, sum(time_spent) AS seconds
FROM dated
GROUP BY ALL
