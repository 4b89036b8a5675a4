SELECT report_date,
    (row_number() OVER (PARTITION BY report_date ORDER BY moving_average DESC, province_state, admin2))::INTEGER
        AS day_rank,
    province_state, admin2, moving_average
FROM rate_trend
QUALIFY day_rank <= 10
