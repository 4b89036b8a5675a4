SELECT * FROM published_counts
WHERE admin2 IN ('Fairfax', 'Arlington', 'Montgomery', 'District of Columbia', 'Loudoun', 'Alexandria')
UNION ALL
SELECT * FROM published_counts WHERE province_state = 'Virginia'
