SELECT dbtable, area, strftime(run_at, '%Y-%m-%d') AS date, strftime(run_at, '%H%M') AS time,
    count(*) FILTER (saved) AS saved_runs, count(*) FILTER (saved IS NOT TRUE) AS unfinished_runs
FROM named_runs
GROUP BY ALL
HAVING saved_runs > 0
