WITH instances (grain, instance, slot, hours, ends) AS (
    SELECT 'QD', i, 4 - i % 4, 6, TIMESTAMP '2024-03-28 12:00:00' - to_hours(6 * i) FROM range(28) AS steps(i)
    UNION ALL
    SELECT 'HD', i, 24 - i % 24, 1, TIMESTAMP '2024-03-28 12:00:00' - to_hours(i) FROM range(196) AS steps(i)
    UNION ALL
    SELECT 'DW', i, isodow(DATE '2024-03-28' - i::INTEGER), 24, TIMESTAMP '2024-03-28 12:00:00' - to_hours(24 * i)
    FROM range(7) AS steps(i)
    UNION ALL
    SELECT 'D', i, 0, 24, TIMESTAMP '2024-03-28 12:00:00' - to_hours(24 * i) FROM range(7) AS steps(i)
    UNION ALL
    VALUES ('WND', 0, 0, 48, TIMESTAMP '2024-03-24 12:00:00'), ('WND', 1, 0, 48, TIMESTAMP '2024-03-17 12:00:00'),
           ('O', 0, 0, 24 * 366, TIMESTAMP '2025-01-01')
)
SELECT grain, instance, slot::INTEGER AS slot, epoch_ms(ends - to_hours(hours)) AS start_ms, epoch_ms(ends) AS end_ms
FROM instances
