SELECT year, month, day, province_state, admin2, site, last_update, confirmed, deaths, recovered, notes
FROM daily_reports SEMI JOIN area_counties USING (province_state, admin2)
WHERE country_region = 'US' AND year = '2020'
    AND regexp_full_match(month, '[0-9]{1,2}') AND TRY_CAST(month AS INTEGER) > 3
