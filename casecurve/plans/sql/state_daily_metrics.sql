WITH state_days AS (
    SELECT province_state, report_date, count(*) AS counties, sum(change)::BIGINT AS new_confirmed
    FROM county_changes GROUP BY ALL
),
states AS (
    SELECT province_state, sum(population)::BIGINT AS population FROM populations GROUP BY ALL
)
SELECT state_days.*, population,
    CASE WHEN population > 0 THEN new_confirmed * 1e6 / population END AS per_million,
    CASE WHEN population > 0 THEN avg(new_confirmed) OVER eight * 1e6 / population END AS average_per_million
FROM state_days LEFT JOIN states USING (province_state)
WINDOW eight AS (PARTITION BY province_state ORDER BY report_date ROWS 7 PRECEDING)
