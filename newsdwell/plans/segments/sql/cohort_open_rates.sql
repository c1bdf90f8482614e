WITH cells AS (
    SELECT device_id, cohort, unnest((SELECT list(category) FROM ${core_categories})) AS category
    FROM ${cohort_members}
), rates AS (
    SELECT cohort, category, coalesce(sum(shown), 0)::BIGINT AS shown, coalesce(sum(opened), 0)::BIGINT AS opened,
           100 * sum(opened) / nullif(sum(shown), 0) AS open_pct, coalesce(sum(shown), 0) / (30 * count(*)) AS exposure
    FROM cells LEFT JOIN ${device_category_engagement} USING (device_id, category)
    GROUP BY cohort, category
), gaps AS (
    SELECT *, open_pct - sum(open_pct * exposure) OVER own / nullif(sum(exposure) OVER own, 0) AS gap
    FROM rates
    WINDOW own AS (PARTITION BY cohort)
), excesses AS (
    SELECT * EXCLUDE (gap), CASE WHEN gap >= 1e-9 THEN gap ELSE 0 END AS excess_pct FROM gaps
)
SELECT *, coalesce(10 * excess_pct / nullif(sum(excess_pct) OVER (PARTITION BY cohort), 0), 0) AS points
FROM excesses
