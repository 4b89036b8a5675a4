WITH rules AS (SELECT DISTINCT * FROM area_rules),
names AS (SELECT stname, ctyname, sum(popestimate2019) AS population FROM county_population GROUP BY ALL),
matches AS (
    SELECT r.*, n.ctyname, n.population,
        EXISTS (SELECT 1 FROM county_labels l WHERE l.stname = n.stname AND l.ctyname = n.ctyname) AS labelled,
        EXISTS (
            SELECT 1 FROM rules other
            WHERE other.area = r.area AND other.stname = r.stname AND other.fragment <> r.fragment
                AND contains(lower(n.ctyname), other.fragment)
        ) AS shared
    FROM rules r LEFT JOIN names n ON n.stname = r.stname AND contains(lower(n.ctyname), r.fragment)
)
SELECT area, stname, fragment, count(ctyname) AS matched_names,
    count(ctyname) FILTER (NOT labelled) AS unlabelled_names, count(ctyname) FILTER (shared) AS shared_names,
    sum(population)::BIGINT AS population
FROM matches GROUP BY ALL
