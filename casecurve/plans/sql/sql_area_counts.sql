SELECT area,
    row_number() OVER (
        PARTITION BY area ORDER BY date, numConfirmed DESC NULLS LAST, province_state, admin2)::INTEGER AS row_order,
    published_counts.*, population
FROM published_counts JOIN area_counties USING (province_state, admin2)
