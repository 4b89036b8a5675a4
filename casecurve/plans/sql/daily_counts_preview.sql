SELECT (row_number() OVER (ORDER BY date, numConfirmed DESC NULLS LAST, province_state, admin2))::INTEGER AS row_order,
    *
FROM published_counts
QUALIFY row_order <= 20
