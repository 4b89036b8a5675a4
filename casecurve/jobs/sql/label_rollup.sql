SELECT stname, admin2, sum(popestimate2019)::BIGINT AS population, count(*) AS census_rows,
    count(DISTINCT ctyname) AS census_names
FROM labelled_census
GROUP BY ALL
