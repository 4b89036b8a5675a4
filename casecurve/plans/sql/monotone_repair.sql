WITH repaired AS (
    SELECT *, min(total) OVER (
        PARTITION BY province_state, admin2 ORDER BY report_date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING
    ) AS repaired_total
    FROM known_totals WHERE total >= 0
)
SELECT province_state, admin2, report_date, total, coalesce(total - lag(total) OVER dates, 0) AS change,
    repaired_total, coalesce(repaired_total - lag(repaired_total) OVER dates, 0) AS repaired_change
FROM repaired
WINDOW dates AS (PARTITION BY province_state, admin2 ORDER BY report_date)
