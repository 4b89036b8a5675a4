WITH site_days AS (
    SELECT province_state, admin2, site, report_date, max(confirmed) AS total
    FROM county_reports WHERE confirmed IS NOT NULL GROUP BY ALL
),
spans AS (
    SELECT *, lead(report_date, 1, DATE 'infinity') OVER (
        PARTITION BY province_state, admin2, site ORDER BY report_date) AS replaced_on
    FROM site_days
)
SELECT province_state, admin2, d.report_date,
    count(*) FILTER (s.report_date = d.report_date) AS reporting_sites, count(*) AS known_sites,
    (sum(s.total) FILTER (s.report_date = d.report_date))::BIGINT AS reported_total,
    sum(s.total)::BIGINT AS completed_total
FROM known_totals d JOIN spans s USING (province_state, admin2)
WHERE s.report_date <= d.report_date AND d.report_date < s.replaced_on
GROUP BY province_state, admin2, d.report_date
