WITH totals AS (
    SELECT 'first' AS run, province_state, admin2, report_date, sum(confirmed)::BIGINT AS total
    FROM county_reports WHERE delay IS NULL OR delay < 2 GROUP BY ALL
    UNION ALL
    SELECT 'backfill', province_state, admin2, report_date, confirmed FROM county_days
),
changes AS (
    SELECT *,
        coalesce(total - lag(total) OVER (PARTITION BY run, province_state, admin2 ORDER BY report_date), 0) AS change
    FROM totals
),
runs AS (
    SELECT *, round(avg(change) OVER eight, 4)::DECIMAL(24, 4) AS moving_average
    FROM changes
    WINDOW eight AS (PARTITION BY run, province_state, admin2 ORDER BY report_date ROWS 7 PRECEDING)
)
SELECT * EXCLUDE (run) FROM runs
WHERE run = CASE WHEN report_date BETWEEN '2020-07-01' AND '2020-07-31' THEN 'backfill' ELSE 'first' END
