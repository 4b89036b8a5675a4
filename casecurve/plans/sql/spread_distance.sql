WITH RECURSIVE edges AS (
    SELECT [stname, admin2] AS node, [neighbor_stname, neighbor_admin2] AS neighbor FROM county_borders
    UNION SELECT [neighbor_stname, neighbor_admin2], [stname, admin2] FROM county_borders
),
reached AS (
    SELECT [province_state, admin2] AS node, min(report_date) AS reached_date
    FROM known_totals WHERE total >= 1000 GROUP BY ALL
),
distances(node, hops) USING KEY (node) AS (
    SELECT node, 0 FROM reached WHERE reached_date < '2020-05-01'
    UNION ALL
    SELECT DISTINCT neighbor, hops + 1
    FROM distances JOIN edges USING (node)
    WHERE NOT EXISTS (SELECT 1 FROM recurring.distances seen WHERE seen.node = neighbor)
)
SELECT node[1] AS province_state, node[2] AS admin2, reached_date, hops
FROM (SELECT DISTINCT node FROM edges) LEFT JOIN reached USING (node) LEFT JOIN distances USING (node)
