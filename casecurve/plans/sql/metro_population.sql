SELECT * FROM metro_counties
