SELECT report_date, country_region, province_state, admin2, site, confirmed, deaths, recovered, false AS revised
FROM dated_reports d
WHERE NOT EXISTS (
    SELECT 1 FROM report_revisions r
    WHERE r.report_date = d.report_date
        AND r.country_region IS NOT DISTINCT FROM d.country_region
        AND r.province_state IS NOT DISTINCT FROM d.province_state
        AND r.admin2 IS NOT DISTINCT FROM d.admin2
        AND r.site IS NOT DISTINCT FROM d.site
)
UNION ALL
SELECT report_date, country_region, province_state, admin2, site, confirmed, deaths, recovered, true
FROM revisions_in_force
WHERE NOT withdrawn
