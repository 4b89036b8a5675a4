SELECT *, (row_number() OVER (PARTITION BY area ORDER BY ctyname, stname))::INTEGER AS name_order
FROM area_census
