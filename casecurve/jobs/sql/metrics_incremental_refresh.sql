SELECT * FROM rate_trend
