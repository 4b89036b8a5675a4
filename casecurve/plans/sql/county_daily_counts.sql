SELECT strftime(report_date, '%Y-%m-%d 00:00:00') AS date,
    sum(confirmed)::BIGINT AS numConfirmed, sum(deaths)::BIGINT AS numDeaths, sum(recovered)::BIGINT AS numRecovered,
    admin2, province_state, admin2 || ' - ' || province_state AS county
FROM dated_reports
WHERE country_region = 'US' AND report_date BETWEEN '2020-04-01' AND '2020-12-31'
GROUP BY ALL
