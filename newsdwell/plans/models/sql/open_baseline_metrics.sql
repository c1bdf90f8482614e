WITH predicted AS (
    SELECT period_name, label = 1 AS opened,
           device_id IN (SELECT device_id FROM ${english_notifications}
                         WHERE event_name = 'Notification Opened'
                           AND event_date BETWEEN '2024-02-10' AND '2024-03-10') AS expected
    FROM ${open_training_set}
), matrix AS (
    SELECT period_name,
           count(*) FILTER (expected AND opened) AS true_pos, count(*) FILTER (expected AND NOT opened) AS false_pos,
           count(*) FILTER (opened AND NOT expected) AS false_neg,
           count(*) FILTER (NOT (expected OR opened)) AS true_neg
    FROM predicted
    GROUP BY period_name
)
SELECT *, (true_pos + true_neg) / (true_pos + false_pos + false_neg + true_neg) AS accuracy,
       true_pos / nullif(true_pos + false_pos, 0) AS precision_value,
       true_pos / nullif(true_pos + false_neg, 0) AS recall_value,
       2 * true_pos / nullif(2 * true_pos + false_pos + false_neg, 0) AS f1_value
FROM matrix
