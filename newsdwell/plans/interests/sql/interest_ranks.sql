WITH tiled AS (
    SELECT device_id, score_month, category,
           (ntile(10) OVER (own ORDER BY mean_score, category))::INTEGER AS mean_tile,
           (ntile(10) OVER (own ORDER BY product_score, category))::INTEGER AS product_tile,
           (ntile(10) OVER (own ORDER BY rms_score, category))::INTEGER AS rms_tile
    FROM ${archived_scores}
    WHERE mean_score + product_score + rms_score IS NOT NULL
    WINDOW own AS (PARTITION BY device_id, score_month)
), summed AS (
    SELECT *, mean_tile + product_tile + rms_tile AS tile_sum FROM tiled
)
SELECT *, (ntile(10) OVER (PARTITION BY device_id, score_month ORDER BY tile_sum, category))::INTEGER AS interest_rank
FROM summed
