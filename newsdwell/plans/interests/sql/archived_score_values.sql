SELECT device_id, category,
       unnest(['mean_score', 'product_score', 'rms_score']) AS score_name,
       unnest([mean_score, product_score, rms_score]) AS score
FROM ${archived_scores}
