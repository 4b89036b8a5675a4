SELECT report_date, country_region, province_state, admin2, site, revision_id, revised_at, confirmed, deaths, recovered
FROM revisions_in_force
WHERE NOT withdrawn
