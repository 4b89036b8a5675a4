WITH newest AS (
    SELECT * FROM named_runs WHERE saved
    QUALIFY row_number() OVER (PARTITION BY area ORDER BY run_at DESC, run_id DESC) = 1
)
SELECT a.area, n.run_id, n.run_at, n.dbtable,
    ((SELECT max(run_at) FROM job_runs)::DATE - n.run_at::DATE)::INTEGER AS age_days,
    (
        SELECT count(*) FROM job_runs r
        WHERE r.area = a.area AND r.saved IS NOT TRUE AND coalesce(r.run_at > n.run_at, true)
    ) AS unfinished_since
FROM (SELECT DISTINCT area FROM job_runs) a LEFT JOIN newest n USING (area)
