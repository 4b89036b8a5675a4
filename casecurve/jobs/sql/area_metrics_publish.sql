SELECT * EXCLUDE (job) FROM published_metrics WHERE job = 'areas'
