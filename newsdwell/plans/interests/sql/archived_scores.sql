SELECT DISTINCT device_id, score_month, category, mean_score, product_score, rms_score
FROM category_scores
WHERE device_id <> '' AND category IS NOT NULL
