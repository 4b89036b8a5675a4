SELECT count(*) AS census_rows, sum(popestimate2019)::BIGINT AS population
FROM county_population
WHERE contains(ctyname, 'Fairfax')
