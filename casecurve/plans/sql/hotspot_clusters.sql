WITH RECURSIVE edges AS (
    SELECT [stname, admin2] AS node, [neighbor_stname, neighbor_admin2] AS neighbor FROM county_borders
    UNION SELECT [neighbor_stname, neighbor_admin2], [stname, admin2] FROM county_borders
),
hot AS (
    SELECT date_trunc('month', report_date)::DATE AS month_start, [province_state, admin2] AS node,
        sum(change)::BIGINT AS new_confirmed
    FROM county_changes JOIN populations USING (province_state, admin2)
    WHERE population > 0
    GROUP BY 1, 2
    HAVING 100 * sum(change) >= max(population)
),
reachable AS (
    SELECT month_start, node, node AS other FROM hot
    UNION
    SELECT r.month_start, r.node, hot.node
    FROM reachable r
    JOIN edges ON edges.node = r.other
    JOIN hot ON hot.node = edges.neighbor AND hot.month_start = r.month_start
)
SELECT month_start, node[1] AS province_state, node[2] AS admin2, new_confirmed,
    min(other)[1] AS cluster_state, min(other)[2] AS cluster_admin2, count(*) AS cluster_size
FROM hot JOIN reachable USING (month_start, node)
GROUP BY month_start, node, new_confirmed
