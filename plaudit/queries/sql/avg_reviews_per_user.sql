SELECT count(*) AS n_users, avg(n) AS mean_reviews, (sum(n) // count(*))::BIGINT AS avg_reviews
FROM (SELECT count(*) AS n FROM reviews GROUP BY user_id)
