SELECT *, (latest_date - peak_date)::INTEGER AS days_since_peak
FROM (
    SELECT province_state, admin2,
        first(report_date ORDER BY moving_average DESC, report_date) AS peak_date, max(moving_average) AS peak_average,
        max(report_date) AS latest_date, last(moving_average ORDER BY report_date) AS latest_average
    FROM rate_trend GROUP BY ALL
)
