WITH filled AS (
    SELECT device_id, score_month, category,
           [mean_score, product_score, rms_score] AS given,
           [coalesce(mean_score, avg(mean_score) OVER own), coalesce(product_score, avg(product_score) OVER own),
            coalesce(rms_score, avg(rms_score) OVER own)] AS scores
    FROM ${archived_scores}
    WINDOW own AS (PARTITION BY device_id, category)
)
SELECT device_id, score_month, category,
       scores[1] AS mean_score, scores[2] AS product_score, scores[3] AS rms_score,
       (list_count(scores) - list_count(given))::INTEGER AS filled_count,
       (power_user_flg IS NOT DISTINCT FROM 'power')::INTEGER AS is_power
FROM filled LEFT JOIN ${master_rows} USING (device_id)
