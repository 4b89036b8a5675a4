SELECT report_date, country_region, province_state, admin2, site, last_update, confirmed, deaths, recovered,
    count(*) OVER report AS versions
FROM dated_reports
WINDOW report AS (PARTITION BY report_date, country_region, province_state, admin2, site)
QUALIFY row_number() OVER (report ORDER BY
    last_update DESC NULLS LAST, confirmed DESC NULLS LAST, deaths DESC NULLS LAST, recovered DESC NULLS LAST) = 1
