WITH weighted AS (
    SELECT known_totals.*, CASE WHEN admin2 <> 'Unassigned' AND population > 0 THEN population::HUGEINT END AS weight
    FROM known_totals LEFT JOIN populations USING (province_state, admin2)
),
pooled AS (
    SELECT *, sum(total) FILTER (admin2 = 'Unassigned' AND total > 0) OVER state_day AS pool,
        sum(weight) OVER state_day AS residents
    FROM weighted
    WINDOW state_day AS (PARTITION BY province_state, report_date)
),
shared AS (
    SELECT *, pool * weight // residents AS whole, pool * weight % residents AS remainder FROM pooled
)
SELECT province_state, admin2, report_date, total,
    coalesce(CASE WHEN admin2 = 'Unassigned' AND residents > 0 THEN -pool ELSE whole + (
        row_number() OVER (PARTITION BY province_state, report_date ORDER BY remainder DESC NULLS LAST, admin2)
        <= pool - sum(whole) OVER (PARTITION BY province_state, report_date))::INTEGER
    END, 0)::BIGINT AS allocated,
    total + allocated AS adjusted_total
FROM shared
