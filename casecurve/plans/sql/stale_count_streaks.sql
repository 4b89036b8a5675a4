WITH marked AS (
    SELECT *, lead(total) OVER dates - total AS step,
        row_number() OVER dates
            - row_number() OVER (PARTITION BY province_state, admin2, total ORDER BY report_date) AS run
    FROM known_totals
    WINDOW dates AS (PARTITION BY province_state, admin2 ORDER BY report_date)
)
SELECT province_state, admin2, min(report_date) AS start_date, max(report_date) AS end_date,
    count(*) AS reported_days, total, max(nullif(step, 0)) AS next_change
FROM marked
WHERE total > 0
GROUP BY province_state, admin2, total, run
HAVING count(*) >= 7
