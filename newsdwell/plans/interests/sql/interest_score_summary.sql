SELECT category, score_name, count(score) AS value_count, count(*) - count(score) AS null_count,
       avg(score) AS mean_value, stddev_samp(score) AS std_value, min(score) AS min_value,
       quantile_cont(score, 0.25) AS q25, quantile_cont(score, 0.5) AS q50, quantile_cont(score, 0.75) AS q75,
       max(score) AS max_value
FROM ${archived_score_values}
GROUP BY ALL
