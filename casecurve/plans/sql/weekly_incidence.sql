WITH weeks AS (
    SELECT province_state, admin2, date_trunc('week', report_date)::DATE AS week_start,
        count(*) AS days, sum(change)::BIGINT AS new_confirmed
    FROM county_changes GROUP BY ALL
)
SELECT w.*, w.new_confirmed * 1e6 / population AS per_million,
    CASE WHEN b.new_confirmed > 0 THEN w.new_confirmed / b.new_confirmed END AS growth_ratio
FROM weeks w
JOIN populations USING (province_state, admin2)
LEFT JOIN weeks b ON b.province_state = w.province_state AND b.admin2 = w.admin2 AND b.week_start = w.week_start - 7
WHERE population > 0
