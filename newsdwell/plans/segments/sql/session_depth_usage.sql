WITH numbered AS (
    SELECT device_id, hash_id, CASE WHEN time_spent > 100 THEN 100 ELSE time_spent END AS seconds,
           row_number() OVER (PARTITION BY device_id, session_id
                              ORDER BY event_timestamp NULLS FIRST, hash_id NULLS FIRST, time_spent NULLS FIRST) AS card
    FROM ${house_views}
    WHERE event_date BETWEEN '2024-02-26' AND '2024-03-27' AND device_id <> '' AND session_id IS NOT NULL
), banded AS (
    SELECT *, max(card) OVER (PARTITION BY device_id) AS depth,
           CASE WHEN card <= 5 THEN 1 WHEN card <= 17 THEN 2 WHEN card <= 78 THEN 3 ELSE 4 END AS band
    FROM numbered
), entries AS (
    SELECT hash_id, replace(replace(unnest(categories), ' ', ''), '-', '_') AS entry FROM articles
), means AS (
    SELECT device_id, CASE WHEN entry = 'कोरोना_वायरस' THEN 'coronavirus' ELSE lower(entry) END AS category, depth,
           avg(seconds) FILTER (band = 1) AS band_1, avg(seconds) FILTER (band = 2) AS band_2,
           avg(seconds) FILTER (band = 3) AS band_3, avg(seconds) FILTER (band = 4) AS band_4,
           count(DISTINCT band)::INTEGER AS band_count
    FROM banded JOIN entries USING (hash_id)
    WHERE entry IS NOT NULL
    GROUP BY ALL
)
SELECT *, (percent_rank() OVER (own ORDER BY round(band_1, 9) NULLS FIRST)
           + percent_rank() OVER (own ORDER BY round(band_2, 9) NULLS FIRST)
           + percent_rank() OVER (own ORDER BY round(band_3, 9) NULLS FIRST)
           + percent_rank() OVER (own ORDER BY round(band_4, 9) NULLS FIRST)) / band_count AS usage_rank
FROM means
WINDOW own AS (PARTITION BY device_id)
