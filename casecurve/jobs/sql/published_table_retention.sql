SELECT dbtable, area, registered, age_days,
    CASE WHEN minute = max(minute) FILTER (registered) OVER (PARTITION BY area) THEN 'current'
        WHEN age_days <= 30 THEN 'recent' WHEN registered THEN 'expired' ELSE 'orphan' END AS status
FROM (
    SELECT dbtable, area, date_trunc('minute', min(run_at)) AS minute, coalesce(bool_or(saved), false) AS registered,
        ((SELECT max(run_at)::DATE FROM job_runs) - min(run_at)::DATE)::INTEGER AS age_days
    FROM named_runs GROUP BY dbtable, area
)
