SELECT province_state, (report_date - day_zero)::INTEGER AS days_since, count(*) AS counties,
    min(total) AS min_total, median(total)::DOUBLE AS median_total, max(total) AS max_total
FROM known_totals
JOIN (
    SELECT province_state, admin2, min(report_date) AS day_zero FROM known_totals WHERE total >= 100 GROUP BY ALL
) USING (province_state, admin2)
WHERE report_date >= day_zero
GROUP BY ALL
