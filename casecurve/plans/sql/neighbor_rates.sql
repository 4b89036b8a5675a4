WITH edges AS (
    SELECT [stname, admin2] AS node, [neighbor_stname, neighbor_admin2] AS neighbor FROM county_borders
    UNION SELECT [neighbor_stname, neighbor_admin2], [stname, admin2] FROM county_borders
),
figures AS (
    SELECT *, [province_state, admin2] AS node
    FROM known_totals JOIN populations USING (province_state, admin2) WHERE population > 0
),
pooled AS (
    SELECT edges.node, report_date, count(*) AS neighbors, sum(total) * 1e6 / sum(population) AS neighbor_per_million
    FROM edges JOIN figures ON figures.node = edges.neighbor
    WHERE edges.node <> edges.neighbor GROUP BY ALL
)
SELECT province_state, admin2, report_date, coalesce(neighbors, 0) AS neighbors,
    total * 1e6 / population AS per_million, neighbor_per_million
FROM figures LEFT JOIN pooled USING (node, report_date)
