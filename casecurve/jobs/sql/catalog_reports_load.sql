SELECT year, month, day, report_date, count(*) AS row_count,
    sum(confirmed)::BIGINT AS confirmed, sum(deaths)::BIGINT AS deaths, sum(recovered)::BIGINT AS recovered
FROM all_reports
GROUP BY ALL
