WITH RECURSIVE
-- Terms that several specifications share. Each specification uses only some of them.
all_reports AS (
    SELECT *,
        CASE WHEN regexp_full_match(year || '-' || month || '-' || day, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
            AND year <> '0000'
        THEN TRY_CAST(year || '-' || month || '-' || day AS DATE) END AS report_date
    FROM daily_reports
),
dated_reports AS (
    SELECT *, last_update::DATE - report_date AS delay FROM all_reports WHERE report_date IS NOT NULL
),
county_reports AS (
    SELECT * FROM dated_reports WHERE country_region = 'US' AND province_state IS NOT NULL AND admin2 IS NOT NULL
),
county_days AS (
    SELECT province_state, admin2, report_date, sum(confirmed)::BIGINT AS confirmed, sum(deaths)::BIGINT AS deaths,
        sum(recovered)::BIGINT AS recovered, count(*) AS report_rows
    FROM county_reports GROUP BY ALL
),
period_days AS (
    SELECT * EXCLUDE (report_rows) FROM county_days WHERE report_date BETWEEN '2020-04-01' AND '2020-12-31'
),
published_counts AS (
    SELECT strftime(report_date, '%Y-%m-%d 00:00:00') AS date, confirmed AS numConfirmed, deaths AS numDeaths,
        recovered AS numRecovered, admin2, province_state, admin2 || ' - ' || province_state AS county
    FROM period_days
),
known_totals AS (
    SELECT province_state, admin2, report_date, confirmed AS total FROM county_days WHERE confirmed IS NOT NULL
),
county_changes AS (
    SELECT province_state, admin2, report_date, confirmed AS total,
        coalesce(confirmed - lag(confirmed) OVER (PARTITION BY province_state, admin2 ORDER BY report_date), 0)
            AS change
    FROM county_days
),
labelled_census AS (
    SELECT * FROM county_population JOIN (SELECT DISTINCT * FROM county_labels) USING (stname, ctyname)
),
populations AS (
    SELECT stname AS province_state, admin2, sum(popestimate2019)::BIGINT AS population
    FROM labelled_census GROUP BY ALL
),
area_census AS (
    SELECT area, stname, ctyname, sum(popestimate2019)::BIGINT AS population
    FROM county_population
    JOIN (
        SELECT DISTINCT area, stname, ctyname
        FROM area_rules JOIN county_population USING (stname)
        WHERE contains(lower(ctyname), fragment)
    ) USING (stname, ctyname)
    GROUP BY ALL
),
area_counties AS (
    SELECT area, stname AS province_state, admin2, sum(population)::BIGINT AS population
    FROM area_census JOIN (SELECT DISTINCT * FROM county_labels) USING (stname, ctyname)
    GROUP BY ALL
),
metro_counties AS (
    SELECT stname AS province_state, admin2, sum(popestimate2019)::BIGINT AS population
    FROM (
        SELECT *, CASE
            WHEN stname = 'Virginia' AND contains(lower(ctyname), 'fairfax') THEN 'Fairfax'
            WHEN stname = 'Virginia' AND contains(lower(ctyname), 'loudoun') THEN 'Loudoun'
            WHEN stname = 'Virginia' AND contains(lower(ctyname), 'alexandria') THEN 'Alexandria'
            WHEN stname = 'Virginia' AND contains(lower(ctyname), 'arlington') THEN 'Arlington'
            WHEN stname = 'District of Columbia' AND contains(lower(ctyname), 'district') THEN stname
            WHEN stname = 'Maryland' AND contains(lower(ctyname), 'montgomery') THEN 'Montgomery'
        END AS admin2
        FROM county_population
    )
    WHERE admin2 IS NOT NULL GROUP BY ALL
),
rate_trend AS (
    SELECT *, round(avg(change) OVER (
        PARTITION BY province_state, admin2 ORDER BY report_date ROWS 7 PRECEDING), 4)::DECIMAL(15, 4) AS moving_average
    FROM (
        SELECT *, coalesce(
            rate - lag(rate) OVER (PARTITION BY province_state, admin2 ORDER BY report_date), 0
        )::DECIMAL(11, 0) AS change
        FROM (
            SELECT province_state, admin2, report_date, confirmed AS total,
                TRY_CAST(round(confirmed::DOUBLE * 1000000 / nullif(population, 0)) AS DECIMAL(10, 0)) AS rate
            FROM county_days JOIN populations USING (province_state, admin2)
        )
    )
),
-- The 25 published columns for each of the three jobs that publish them.
published_rates AS (
    SELECT job, area, published_counts.*,
        TRY_CAST(round(numConfirmed::DOUBLE * 1000000 / nullif(population, 0)) AS DECIMAL(10, 0)) AS numConfirmedPerM,
        TRY_CAST(round(numDeaths::DOUBLE * 1000000 / nullif(population, 0)) AS DECIMAL(10, 0)) AS numDeathsPerM,
        TRY_CAST(round(numRecovered::DOUBLE * 1000000 / nullif(population, 0)) AS DECIMAL(10, 0)) AS numRecoveredPerM
    FROM published_counts
    JOIN (
        SELECT 'areas' AS job, * FROM area_counties
        UNION ALL SELECT 'counties', NULL, * FROM populations
        UNION ALL SELECT 'metro', NULL, * FROM metro_counties
    ) USING (province_state, admin2)
),
published_changes AS (
    SELECT *,
        lag(numConfirmed) OVER days AS dayBefore, coalesce(numConfirmed - dayBefore, 0) AS change,
        lag(numDeaths) OVER days AS dayBeforeDeaths, coalesce(numDeaths - dayBeforeDeaths, 0) AS changeDeaths,
        lag(numRecovered) OVER days AS dayBeforeRecovered,
        coalesce(numRecovered - dayBeforeRecovered, 0) AS changeRecovered,
        lag(numConfirmedPerM) OVER days AS dayBeforePerM,
        coalesce(numConfirmedPerM - dayBeforePerM, 0)::DECIMAL(11, 0) AS changePerM,
        lag(numDeathsPerM) OVER days AS dayBeforeDeathsPerM,
        coalesce(numDeathsPerM - dayBeforeDeathsPerM, 0)::DECIMAL(11, 0) AS changeDeathsPerM,
        lag(numRecoveredPerM) OVER days AS dayBeforeRecoveredPerM,
        coalesce(numRecoveredPerM - dayBeforeRecoveredPerM, 0)::DECIMAL(11, 0) AS changeRecoveredPerM
    FROM published_rates
    WINDOW days AS (PARTITION BY job, area, province_state, admin2 ORDER BY date)
),
published_metrics AS (
    SELECT *,
        round(avg(changePerM) OVER recent, 4)::DECIMAL(15, 4) AS movingAveragePerM,
        round(avg(changeDeathsPerM) OVER recent, 4)::DECIMAL(15, 4) AS movingAverageDeathsPerM,
        round(avg(changeRecoveredPerM) OVER recent, 4)::DECIMAL(15, 4) AS movingRecoveredPerM
    FROM published_changes
    WINDOW recent AS (PARTITION BY job, area, province_state, admin2 ORDER BY date ROWS 7 PRECEDING)
),
merge_moves AS (
    SELECT DISTINCT * FROM county_merges WHERE admin2 <> merged_into
),
merge_paths AS (
    SELECT DISTINCT stname, admin2, [admin2] AS path FROM county_merges
    UNION ALL
    SELECT p.stname, p.admin2, list_append(p.path, m.merged_into)
    FROM merge_paths p JOIN merge_moves m ON m.stname = p.stname AND m.admin2 = p.path[-1]
    WHERE NOT list_contains(p.path, m.merged_into)
),
merge_roots AS (
    SELECT stname, admin2, path[-1] AS root_admin2, (len(path) - 1)::INTEGER AS hops
    FROM merge_paths p
    WHERE NOT EXISTS (SELECT 1 FROM merge_moves m WHERE m.stname = p.stname AND m.admin2 = p.path[-1])
),
revisions_in_force AS (
    SELECT * FROM report_revisions
    QUALIFY row_number() OVER (
        PARTITION BY report_date, country_region, province_state, admin2, site
        ORDER BY revised_at DESC, revision_id DESC) = 1
),
named_runs AS (
    SELECT *, area || '_moving_average_' || strftime(run_at, '%Y%m%d_%H%M') AS dbtable FROM job_runs
)
