SELECT province_state, admin2, alert_level, report_date, total
FROM (SELECT *, unnest([1000, 10000, 50000]) AS alert_level FROM known_totals)
JOIN populations USING (province_state, admin2)
WHERE population > 0 AND total::HUGEINT * 1000000 >= population::HUGEINT * alert_level
QUALIFY row_number() OVER (PARTITION BY province_state, admin2, alert_level ORDER BY report_date) = 1
