SELECT *, count(*) OVER seven_days AS days_reported,
    round(avg(change) OVER eight_rows, 4)::DECIMAL(24, 4) AS row_average,
    round(sum(change) OVER seven_days / 7, 4)::DECIMAL(24, 4) AS calendar_average
FROM county_changes
WINDOW eight_rows AS (PARTITION BY province_state, admin2 ORDER BY report_date ROWS 7 PRECEDING),
    seven_days AS (PARTITION BY province_state, admin2 ORDER BY report_date RANGE INTERVAL 6 DAYS PRECEDING)
