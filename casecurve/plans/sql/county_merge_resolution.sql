SELECT DISTINCT stname, admin2, root_admin2, hops, root_admin2 IS NULL AS in_loop
FROM county_merges LEFT JOIN merge_roots USING (stname, admin2)
