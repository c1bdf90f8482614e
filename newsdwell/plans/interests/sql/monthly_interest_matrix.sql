SELECT device_id, (score_month + INTERVAL 1 MONTH)::DATE AS grouping_date,
       coalesce(max(interest_rank) FILTER (category = 'business'), 0) AS business,
       coalesce(max(interest_rank) FILTER (category = 'entertainment'), 0) AS entertainment,
       coalesce(max(interest_rank) FILTER (category = 'miscellaneous'), 0) AS miscellaneous,
       coalesce(max(interest_rank) FILTER (category = 'national'), 0) AS "national",
       coalesce(max(interest_rank) FILTER (category = 'politics'), 0) AS politics,
       coalesce(max(interest_rank) FILTER (category = 'science'), 0) AS science,
       coalesce(max(interest_rank) FILTER (category = 'sports'), 0) AS sports,
       coalesce(max(interest_rank) FILTER (category = 'startup'), 0) AS startup,
       coalesce(max(interest_rank) FILTER (category = 'technology'), 0) AS technology,
       coalesce(max(interest_rank) FILTER (category = 'world'), 0) AS world
FROM ${interest_ranks} JOIN ${core_categories} USING (category)
GROUP BY ALL
