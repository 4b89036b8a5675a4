WITH calendar AS (
    SELECT province_state, admin2,
        unnest(generate_series(min(report_date), max(report_date), INTERVAL 1 DAY))::DATE AS calendar_day
    FROM known_totals GROUP BY province_state, admin2
)
SELECT c.province_state, c.admin2, calendar_day AS report_date, a.total AS carried_total,
    (calendar_day - a.report_date)::INTEGER AS age_days,
    a.total + (b.total - a.total) * age_days / greatest(b.report_date - a.report_date, 1) AS interpolated_total
FROM calendar c
ASOF JOIN known_totals a ON a.province_state = c.province_state AND a.admin2 = c.admin2
    AND calendar_day >= a.report_date
ASOF JOIN known_totals b ON b.province_state = c.province_state AND b.admin2 = c.admin2
    AND calendar_day <= b.report_date
