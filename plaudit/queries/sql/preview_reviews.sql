SELECT * FROM reviews ORDER BY ALL NULLS FIRST LIMIT 20
