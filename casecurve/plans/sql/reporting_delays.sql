SELECT province_state, date_trunc('month', report_date)::DATE AS month_start, count(*) AS report_rows,
    count(*) - count(delay) AS unstamped_rows, count(*) FILTER (delay >= 2) AS late_rows, avg(delay) AS mean_delay,
    list(delay ORDER BY delay NULLS LAST)[(99 * count(delay) + 99) // 100]::INTEGER AS p99_delay,
    max(delay)::INTEGER AS max_delay
FROM dated_reports
WHERE country_region = 'US'
GROUP BY 1, 2
