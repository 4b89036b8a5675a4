WITH totals AS (
    SELECT province_state, admin2, report_date, unnest(['confirmed', 'deaths', 'recovered']) AS series,
        unnest([confirmed, deaths, recovered]) AS total
    FROM county_days
),
rates AS (
    SELECT totals.*, TRY_CAST(round(total::DOUBLE * 100000 / nullif(population, 0)) AS DECIMAL(10, 0)) AS rate
    FROM totals JOIN populations USING (province_state, admin2)
),
changes AS (
    SELECT *, coalesce(total - lag(total) OVER dates, 0) AS change,
        coalesce(rate - lag(rate) OVER dates, 0)::DECIMAL(11, 0) AS rate_change
    FROM rates
    WINDOW dates AS (PARTITION BY province_state, admin2, series ORDER BY report_date)
)
SELECT province_state, admin2, report_date, series,
    total, change, round(avg(change) OVER fortnight, 4)::DECIMAL(24, 4) AS average_change,
    rate, rate_change, round(avg(rate_change) OVER fortnight, 4)::DECIMAL(15, 4) AS average_rate_change
FROM changes
WINDOW fortnight AS (PARTITION BY province_state, admin2, series ORDER BY report_date ROWS 13 PRECEDING)
