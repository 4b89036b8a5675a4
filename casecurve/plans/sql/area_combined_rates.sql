WITH members AS (
    SELECT *, sum(population) OVER (PARTITION BY area) AS residents FROM area_counties WHERE population > 0
)
SELECT area, report_date, sum(total)::BIGINT AS confirmed, count(*) AS counties, sum(population)::BIGINT AS population,
    sum(total) * 1e6 / sum(population) AS per_million, sum(population) / max(residents) AS coverage
FROM members JOIN known_totals USING (province_state, admin2)
GROUP BY area, report_date
