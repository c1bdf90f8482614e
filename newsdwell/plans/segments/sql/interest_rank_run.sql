WITH summed AS (
    SELECT device_id, category,
           ntile(10) OVER (own ORDER BY round(mean_score, 9), category)
           + ntile(10) OVER (own ORDER BY round(product_score, 9), category)
           + ntile(10) OVER (own ORDER BY round(rms_score, 9), category) AS tile_sum
    FROM ${personalisation_features}
    WHERE mean_score IS NOT NULL
    WINDOW own AS (PARTITION BY device_id)
), ranked AS (
    SELECT *, (ntile(10) OVER (PARTITION BY device_id ORDER BY tile_sum, category))::INTEGER AS interest_rank
    FROM summed
)
SELECT device_id,
       coalesce(max(interest_rank) FILTER (category = 'business'), 0) AS business,
       coalesce(max(interest_rank) FILTER (category = 'entertainment'), 0) AS entertainment,
       coalesce(max(interest_rank) FILTER (category = 'miscellaneous'), 0) AS miscellaneous,
       coalesce(max(interest_rank) FILTER (category = 'national'), 0) AS "national",
       coalesce(max(interest_rank) FILTER (category = 'politics'), 0) AS politics,
       coalesce(max(interest_rank) FILTER (category = 'science'), 0) AS science,
       coalesce(max(interest_rank) FILTER (category = 'sports'), 0) AS sports,
       coalesce(max(interest_rank) FILTER (category = 'startup'), 0) AS startup,
       coalesce(max(interest_rank) FILTER (category = 'technology'), 0) AS technology,
       coalesce(max(interest_rank) FILTER (category = 'world'), 0) AS world,
       DATE '2024-03-28' AS grouping_date
FROM ranked JOIN ${core_categories} USING (category)
GROUP BY device_id
