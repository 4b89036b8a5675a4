WITH sources AS (
    SELECT [country_region, province_state, admin2, site] AS source, report_date, max(report_date) OVER () AS newest
    FROM dated_reports
),
missing AS (
    SELECT source, unnest(generate_series(min(report_date), newest, INTERVAL 1 DAY))::DATE AS missing_day, newest
    FROM sources GROUP BY source, newest
    EXCEPT SELECT * FROM sources
),
runs AS (
    SELECT *, missing_day - (row_number() OVER (PARTITION BY source ORDER BY missing_day))::INTEGER AS run FROM missing
)
SELECT source[1] AS country_region, source[2] AS province_state, source[3] AS admin2, source[4] AS site,
    min(missing_day) AS gap_start, max(missing_day) AS gap_end, count(*)::INTEGER AS missing_days,
    bool_or(missing_day = newest) AS ongoing
FROM runs
GROUP BY source, run
