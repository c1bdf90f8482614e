SELECT device_id, score_month, category, mean_score,
       (rank() OVER (PARTITION BY device_id, score_month ORDER BY mean_score DESC))::INTEGER AS score_rank
FROM ${archived_scores}
WHERE mean_score IS NOT NULL
QUALIFY score_rank <= 2
