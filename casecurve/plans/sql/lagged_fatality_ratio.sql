SELECT d.province_state, d.admin2, d.report_date, confirmed, deaths,
    b.report_date AS base_date, b.total AS base_confirmed,
    CASE WHEN confirmed > 0 THEN deaths / confirmed END AS crude_ratio,
    CASE WHEN b.total > 0 THEN deaths / b.total END AS lagged_ratio
FROM county_days d
ASOF LEFT JOIN known_totals b
    ON b.province_state = d.province_state AND b.admin2 = d.admin2 AND d.report_date - 14 >= b.report_date
