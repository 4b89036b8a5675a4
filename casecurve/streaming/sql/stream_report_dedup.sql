SELECT DISTINCT report_date, country_region, province_state, admin2, site, last_update, confirmed, deaths, recovered
FROM dated_reports
