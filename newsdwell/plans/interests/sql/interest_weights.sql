WITH based AS (
    SELECT device_id, score_month, category, interest_rank,
           CASE WHEN max(interest_rank) OVER (PARTITION BY device_id, score_month) >= 7
                THEN [0, 0, 0, 0, 0, 0.05, 0.05, 0.1, 0.3, 0.5][interest_rank]
                ELSE [0.05, 0.05, 0.1, 0.15, 0.15, 0.5][interest_rank] END::DOUBLE
           / count(*) OVER (PARTITION BY device_id, score_month, interest_rank) AS base_weight
    FROM ${interest_ranks} JOIN ${core_categories} USING (category)
), topped_up AS (
    SELECT *, base_weight + (1 - sum(base_weight) OVER own) / count(*) OVER own AS weight
    FROM based
    WINDOW own AS (PARTITION BY device_id, score_month)
)
SELECT * REPLACE (CASE WHEN abs(weight) <= 1e-12 THEN 0 ELSE weight END AS weight) FROM topped_up
