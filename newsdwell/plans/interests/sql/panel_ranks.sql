SELECT device_id, grouping_date, category, interest_rank
FROM (UNPIVOT ${monthly_interest_matrix}
      ON COLUMNS(* EXCLUDE (device_id, grouping_date)) INTO NAME category VALUE interest_rank)
