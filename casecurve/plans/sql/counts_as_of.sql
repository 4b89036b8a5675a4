WITH known AS (
    SELECT cutoff::DATE AS cutoff, province_state, admin2, report_date, sum(confirmed)::BIGINT AS known_total
    FROM county_reports
    JOIN generate_series(DATE '2020-04-01', DATE '2021-04-01', INTERVAL 1 MONTH) AS cutoffs(cutoff)
        ON report_date < cutoff AND coalesce(last_update < cutoff, true)
    WHERE confirmed IS NOT NULL
    GROUP BY ALL
)
SELECT known.*, total AS final_total
FROM known JOIN known_totals USING (province_state, admin2, report_date)
QUALIFY report_date = max(report_date) OVER (PARTITION BY cutoff, province_state, admin2)
