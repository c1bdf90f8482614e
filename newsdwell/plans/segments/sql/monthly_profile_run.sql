WITH ranks AS (
    SELECT device_id, category, interest_rank FROM ${panel_ranks}
    UNION ALL
    SELECT device_id, category, interest_rank
    FROM (UNPIVOT ${interest_rank_run}
          ON COLUMNS(* EXCLUDE (device_id, grouping_date)) INTO NAME category VALUE interest_rank)
), summary AS (
    SELECT device_id, category, count(*) AS month_count, avg(interest_rank) AS mean_rank,
           coalesce(stddev_samp(interest_rank), 0) AS std_rank
    FROM ranks
    WHERE device_id IN (SELECT device_id FROM ${master_rows} WHERE platform = 'ANDROID' AND tenant = 'en')
    GROUP BY ALL
)
SELECT summary.*,
       CASE WHEN mean_rank >= 8 THEN if(round(std_rank, 9) < 1, 3, 2)
            WHEN mean_rank <= 3 THEN if(round(std_rank, 9) < 1, -2, -1)
            ELSE if(round(std_rank, 9) < 1, 1, 0) END AS stability_label,
       old_label
FROM summary
LEFT JOIN (SELECT device_id, category, stability_label AS old_label FROM ${interest_stability_labels})
     USING (device_id, category)
