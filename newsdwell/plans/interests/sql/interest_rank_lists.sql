SELECT device_id, score_month,
       list(category ORDER BY interest_rank DESC, category) AS categories,
       list(interest_rank ORDER BY interest_rank DESC) AS ranks,
       coalesce(string_agg(category, '_' ORDER BY category) FILTER (interest_rank = 10), '') AS favorites
FROM ${interest_ranks}
WHERE score_month = '2024-01-01'
GROUP BY device_id, score_month
