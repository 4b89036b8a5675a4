WITH revised AS (
    SELECT v.revision_id, v.country_region, v.province_state, v.report_date, v.withdrawn, v.confirmed,
        count(r.report_date) > 0 AS was_sent, coalesce(sum(r.confirmed), 0) AS sent
    FROM revisions_in_force v
    LEFT JOIN dated_reports r ON r.report_date = v.report_date
        AND r.country_region IS NOT DISTINCT FROM v.country_region
        AND r.province_state IS NOT DISTINCT FROM v.province_state
        AND r.admin2 IS NOT DISTINCT FROM v.admin2
        AND r.site IS NOT DISTINCT FROM v.site
    GROUP BY ALL
)
SELECT country_region, province_state, date_trunc('month', report_date)::DATE AS month_start,
    count(*) FILTER (NOT withdrawn AND was_sent) AS replaced_reports,
    count(*) FILTER (NOT withdrawn AND NOT was_sent) AS inserted_reports,
    count(*) FILTER (withdrawn AND was_sent) AS withdrawn_reports,
    count(*) FILTER (withdrawn AND NOT was_sent) AS idle_withdrawals,
    sum(if(withdrawn, 0, coalesce(confirmed, 0)) - sent)::BIGINT AS confirmed_change
FROM revised GROUP BY ALL
