WITH totals AS (
    SELECT 'old' AS run, province_state, admin2, report_date, sum(confirmed)::BIGINT AS total
    FROM county_reports WHERE last_update IS NULL OR last_update < '2020-10-01' GROUP BY ALL
    UNION ALL
    SELECT 'new', province_state, admin2, report_date, confirmed FROM county_days
),
changes AS (
    SELECT *,
        coalesce(total - lag(total) OVER (PARTITION BY run, province_state, admin2 ORDER BY report_date), 0) AS change
    FROM totals
),
runs AS (
    SELECT *, round(avg(change) OVER eight, 4)::DECIMAL(24, 4) AS moving_average
    FROM changes
    WINDOW eight AS (PARTITION BY run, province_state, admin2 ORDER BY report_date ROWS 7 PRECEDING)
)
SELECT province_state, admin2, report_date, CASE WHEN o.run IS NULL THEN 'added' ELSE 'changed' END AS status,
    o.total AS old_total, n.total AS new_total, o.change AS old_change, n.change AS new_change,
    o.moving_average AS old_average, n.moving_average AS new_average
FROM (SELECT * FROM runs WHERE run = 'new') n
LEFT JOIN (SELECT * FROM runs WHERE run = 'old') o USING (province_state, admin2, report_date)
WHERE report_date < '2020-10-01'
    AND (o.total, o.change, o.moving_average) IS DISTINCT FROM (n.total, n.change, n.moving_average)
