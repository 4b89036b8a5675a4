WITH source_days AS (
    SELECT province_state, admin2, site, report_date, max(confirmed) AS confirmed, max(deaths) AS deaths
    FROM county_reports GROUP BY ALL
),
rises AS (
    SELECT province_state, report_date, greatest(confirmed - lag(confirmed) OVER dates, 0) AS more_confirmed,
        greatest(deaths - lag(deaths) OVER dates, 0) AS more_deaths
    FROM source_days
    WINDOW dates AS (PARTITION BY province_state, admin2, site ORDER BY report_date)
),
state_days AS (
    SELECT province_state, report_date, ln(1 + sum(more_confirmed)) AS x, ln(1 + sum(more_deaths)) AS y
    FROM rises GROUP BY ALL
),
lags AS (
    SELECT province_state, (b.report_date - a.report_date)::INTEGER AS lag_days, count(*) AS pairs,
        corr(b.y, a.x) AS correlation, regr_slope(b.y, a.x) AS slope
    FROM state_days a JOIN state_days b USING (province_state)
    WHERE b.report_date - a.report_date BETWEEN 0 AND 28
    GROUP BY 1, 2
    HAVING count(*) >= 30 AND count(DISTINCT a.x) > 1 AND count(DISTINCT b.y) > 1
)
SELECT * FROM lags
QUALIFY row_number() OVER (PARTITION BY province_state ORDER BY round(correlation, 9) DESC, lag_days) = 1
