WITH latest AS (
    SELECT *, TRY_CAST(round(total::DOUBLE * 1000000 / nullif(population, 0)) AS DECIMAL(10, 0)) AS rate
    FROM known_totals LEFT JOIN populations USING (province_state, admin2)
    QUALIFY report_date = max(report_date) OVER (PARTITION BY province_state, admin2)
)
SELECT *,
    CASE WHEN rate IS NOT NULL
    THEN rank() OVER (PARTITION BY province_state ORDER BY rate DESC NULLS LAST) END::INTEGER AS state_rank,
    (max(report_date) OVER () - report_date)::INTEGER AS days_behind
FROM latest
