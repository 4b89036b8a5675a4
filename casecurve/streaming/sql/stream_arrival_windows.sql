WITH windowed AS (
    SELECT *, time_bucket(INTERVAL 6 HOURS, last_update) - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM all_reports
    WHERE country_region = 'US' AND last_update IS NOT NULL
)
SELECT window_start, window_start + INTERVAL 24 HOURS AS window_end, province_state, count(*) AS report_rows,
    count(*) FILTER (last_update::DATE - report_date >= 2) AS late_rows,
    count(*) FILTER (confirmed IS NULL AND deaths IS NULL AND recovered IS NULL) AS empty_rows
FROM windowed
GROUP BY window_start, province_state
