WITH marked AS (
    SELECT *,
        count_if(moving_average < 250) OVER (PARTITION BY province_state, admin2 ORDER BY report_date) AS calm_rows,
        report_date = max(report_date) OVER (PARTITION BY province_state, admin2) AS is_last
    FROM rate_trend
)
SELECT province_state, admin2, min(report_date) AS start_date, max(report_date) AS end_date,
    count(*) AS reported_days, max(moving_average) AS peak_average, bool_or(is_last) AS ongoing
FROM marked
WHERE moving_average >= 250
GROUP BY province_state, admin2, calm_rows
