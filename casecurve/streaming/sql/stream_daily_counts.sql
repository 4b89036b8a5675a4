SELECT * FROM county_days
