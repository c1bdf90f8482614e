WITH summary AS (
    SELECT device_id, category, avg(interest_rank) AS mean_rank, coalesce(stddev_samp(interest_rank), 0) AS std_rank
    FROM ${panel_ranks}
    GROUP BY ALL
)
SELECT *, CASE WHEN mean_rank >= 8 THEN if(round(std_rank, 9) < 1, 3, 2)
               WHEN mean_rank <= 3 THEN if(round(std_rank, 9) < 1, -2, -1)
               ELSE if(round(std_rank, 9) < 1, 1, 0) END AS stability_label
FROM summary
