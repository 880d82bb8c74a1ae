SELECT user_id, count(*) AS n_reviews
FROM reviews GROUP BY user_id ORDER BY n_reviews DESC, user_id NULLS FIRST LIMIT 20
