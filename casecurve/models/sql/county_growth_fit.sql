SELECT province_state, admin2, month_start, points, exp(slope) AS daily_factor, exp(intercept) AS start_total,
    CASE WHEN slope > 0.0001 THEN ln(2) / slope END AS doubling_days
FROM (
    SELECT province_state, admin2, date_trunc('month', report_date)::DATE AS month_start, count(*) AS points,
        regr_slope(ln(total), day(report_date) - 1) AS slope,
        regr_intercept(ln(total), day(report_date) - 1) AS intercept
    FROM known_totals WHERE total > 0 GROUP BY ALL
)
WHERE points >= 7
