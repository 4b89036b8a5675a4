WITH revised AS (
    SELECT *, [site] AS site_key FROM revisions_in_force WHERE country_region = 'US'
),
newest AS (
    SELECT *, [site] AS site_key FROM county_reports
    QUALIFY row_number() OVER (
        PARTITION BY province_state, admin2, site, report_date
        ORDER BY last_update DESC NULLS LAST, confirmed DESC NULLS LAST) = 1
),
corrected AS (
    SELECT province_state, admin2, report_date, confirmed
    FROM newest ANTI JOIN revised USING (province_state, admin2, site_key, report_date)
    UNION ALL
    SELECT province_state, admin2, report_date, confirmed FROM revised WHERE NOT withdrawn
),
rates AS (
    SELECT province_state, admin2, report_date, sum(confirmed)::BIGINT AS total,
        TRY_CAST(round(total::DOUBLE * 1000000 / nullif(population, 0)) AS DECIMAL(10, 0)) AS rate
    FROM corrected JOIN populations USING (province_state, admin2)
    GROUP BY province_state, admin2, report_date, population
),
changes AS (
    SELECT *, coalesce(rate - lag(rate) OVER dates, 0)::DECIMAL(11, 0) AS change
    FROM rates
    WINDOW dates AS (PARTITION BY province_state, admin2 ORDER BY report_date)
)
SELECT *, round(avg(change) OVER eight, 4)::DECIMAL(15, 4) AS moving_average
FROM changes
WINDOW eight AS (PARTITION BY province_state, admin2 ORDER BY report_date ROWS 7 PRECEDING)
