SELECT year, month, day, country_region, province_state, admin2, site, last_update, confirmed, deaths, recovered,
    CASE
        WHEN report_date IS NULL THEN 'bad_date'
        WHEN coalesce(trim(country_region, ' '), '') = '' THEN 'no_country'
        WHEN country_region = 'US'
            AND '' IN (coalesce(trim(province_state, ' '), ''), coalesce(trim(admin2, ' '), '')) THEN 'no_county'
        WHEN confirmed IS NULL AND deaths IS NULL AND recovered IS NULL THEN 'no_counts'
        WHEN confirmed < 0 OR deaths < 0 OR recovered < 0 THEN 'negative_count'
    END AS reason
FROM all_reports
WHERE reason IS NOT NULL
