SELECT province_state, admin2, report_date, change, (median(change) OVER earlier)::DOUBLE AS baseline,
    CASE WHEN change > 0 THEN 'spike' ELSE 'drop' END AS kind
FROM county_changes
WINDOW earlier AS (PARTITION BY province_state, admin2 ORDER BY report_date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER earlier = 14 AND abs(change) >= 20 AND abs(change) > 5 * abs(baseline)
