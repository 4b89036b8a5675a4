WITH reported AS (
    SELECT province_state, admin2, count(*) AS report_rows FROM daily_reports
    WHERE country_region = 'US' AND province_state IS NOT NULL AND admin2 IS NOT NULL GROUP BY ALL
)
SELECT province_state, admin2, 'reports_only' AS side, report_rows, NULL::BIGINT AS population
FROM reported ANTI JOIN populations USING (province_state, admin2)
UNION ALL
SELECT province_state, admin2, 'census_only', 0, population
FROM populations ANTI JOIN reported USING (province_state, admin2)
