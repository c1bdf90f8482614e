WITH counts AS (
    SELECT grouping_date, unnest(['favorite', 'dislike']) AS count_kind,
           unnest([count(*) FILTER (interest_rank >= 9), count(*) FILTER (interest_rank <= 2)]) AS category_count
    FROM ${panel_ranks}
    GROUP BY device_id, grouping_date
)
SELECT grouping_date, count_kind, category_count::INTEGER AS category_count, count(*) AS device_count,
       count(*) / sum(count(*)) OVER bars AS device_share,
       row_number() OVER (bars ORDER BY count(*) DESC, category_count) = 1 AS is_mode
FROM counts
GROUP BY grouping_date, count_kind, category_count
WINDOW bars AS (PARTITION BY grouping_date, count_kind)
