SELECT device_id, (grouping_date - INTERVAL 1 MONTH)::DATE AS score_month,
       (COLUMNS(* EXCLUDE (device_id, grouping_date)) > 0)::INTEGER
FROM ${monthly_interest_matrix}
