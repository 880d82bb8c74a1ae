SELECT src, dst, first(delivered_at ORDER BY delivered_at NULLS FIRST) AS added_at
FROM (
    SELECT * FROM friendships
    UNION ALL BY NAME SELECT * FROM delivered_friendships WHERE n_fields = 2
)
WHERE src IS NOT NULL AND dst IS NOT NULL GROUP BY src, dst
