SELECT stname,
    (sum(popestimate2019) FILTER (sumlev = 40))::BIGINT AS state_estimate,
    (sum(popestimate2019) FILTER (admin2 IS NOT NULL))::BIGINT AS labelled_population,
    (sum(popestimate2019) FILTER (admin2 IS NULL AND sumlev = 50))::BIGINT AS unlabelled_population,
    CASE WHEN state_estimate > 0 THEN labelled_population / state_estimate END AS coverage
FROM county_population LEFT JOIN (SELECT DISTINCT * FROM county_labels) USING (stname, ctyname)
GROUP BY stname
