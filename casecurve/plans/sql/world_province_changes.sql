WITH sums AS (
    SELECT country_region, province_state, report_date,
        sum(confirmed)::BIGINT AS confirmed, sum(deaths)::BIGINT AS deaths
    FROM dated_reports GROUP BY ALL
),
changes AS (
    SELECT *, lag(confirmed) OVER dates AS previous_confirmed, lag(deaths) OVER dates AS previous_deaths,
        coalesce(confirmed - previous_confirmed, 0) AS new_confirmed,
        coalesce(deaths - previous_deaths, 0) AS new_deaths
    FROM sums
    WINDOW dates AS (PARTITION BY country_region, province_state ORDER BY report_date)
)
SELECT *, round(avg(new_confirmed) OVER eight, 4)::DECIMAL(24, 4) AS average_confirmed,
    round(avg(new_deaths) OVER eight, 4)::DECIMAL(24, 4) AS average_deaths
FROM changes
WINDOW eight AS (PARTITION BY country_region, province_state ORDER BY report_date ROWS 7 PRECEDING)
