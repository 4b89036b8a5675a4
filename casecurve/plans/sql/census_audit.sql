SELECT * FROM (
    SELECT stname, ctyname, count(*) AS census_rows, sum(popestimate2019)::BIGINT AS population,
        count(*) > 1 AS several_rows, count(DISTINCT sumlev) > 1 AS mixed_levels,
        coalesce(sum(popestimate2019) <= 0, true) AS no_population,
        bool_or(sumlev = 50 AND admin2 IS NULL) AS unlabelled
    FROM county_population LEFT JOIN (SELECT DISTINCT * FROM county_labels) USING (stname, ctyname)
    GROUP BY stname, ctyname
)
WHERE several_rows OR mixed_levels OR no_population OR unlabelled
