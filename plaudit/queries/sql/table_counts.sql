SELECT 'reviews' AS table_name, count(*) AS n_rows FROM reviews
UNION ALL SELECT 'businesses', count(*) FROM businesses
UNION ALL SELECT 'friendships', count(*) FROM friendships
