SELECT * EXCLUDE (job, area) FROM published_metrics WHERE job = 'counties'
