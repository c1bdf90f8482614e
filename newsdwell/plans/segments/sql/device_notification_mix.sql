WITH blended AS (
    SELECT device_id, rates.category, sum(weight * points) AS raw_points,
           sum(sum(weight * points)) OVER (PARTITION BY device_id) AS total
    FROM ${interest_weights} AS weights JOIN ${cohort_open_rates} AS rates ON rates.cohort = weights.category
    WHERE score_month = '2024-01-01'
    GROUP BY device_id, rates.category
)
SELECT device_id, category, 10 * raw_points / total AS points FROM blended WHERE total >= 1e-9
