WITH sums AS (
    SELECT country_region, province_state, admin2, report_date, sum(confirmed) AS confirmed, sum(deaths) AS deaths
    FROM dated_reports GROUP BY ALL
),
changes AS (
    SELECT *, coalesce(confirmed - lag(confirmed) OVER dates, 0) AS more_confirmed,
        coalesce(deaths - lag(deaths) OVER dates, 0) AS more_deaths
    FROM sums
    WINDOW dates AS (PARTITION BY country_region, province_state, admin2 ORDER BY report_date)
),
levelled AS (
    SELECT *, unnest([0, 1, 2, 3]) AS depth, [country_region, province_state, admin2] AS place FROM changes
)
SELECT date_trunc('month', report_date)::DATE AS month_start,
    ['world', 'country', 'state', 'county'][depth + 1] AS geo_level,
    CASE WHEN depth >= 1 THEN place[1] END AS country_region,
    CASE WHEN depth >= 2 THEN place[2] END AS province_state,
    CASE WHEN depth >= 3 THEN place[3] END AS admin2,
    sum(more_confirmed)::BIGINT AS new_confirmed, sum(more_deaths)::BIGINT AS new_deaths,
    count(DISTINCT place) AS places
FROM levelled
GROUP BY 1, 2, 3, 4, 5
