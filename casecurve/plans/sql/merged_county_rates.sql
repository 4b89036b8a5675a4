WITH roots AS (
    SELECT stname AS province_state, admin2, root_admin2 AS root FROM merge_roots
),
residents AS (
    SELECT province_state, coalesce(root, admin2) AS root_admin2, sum(population)::BIGINT AS population
    FROM populations LEFT JOIN roots USING (province_state, admin2) GROUP BY ALL
),
cases AS (
    SELECT province_state, coalesce(root, admin2) AS root_admin2, report_date,
        count(*) AS counties, sum(total)::BIGINT AS total
    FROM known_totals LEFT JOIN roots USING (province_state, admin2) GROUP BY ALL
)
SELECT *, CASE WHEN population > 0 THEN total * 1e6 / population END AS per_million
FROM cases LEFT JOIN residents USING (province_state, root_admin2)
