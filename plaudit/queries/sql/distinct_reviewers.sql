SELECT count(*) AS n_users FROM (SELECT DISTINCT user_id FROM reviews)
