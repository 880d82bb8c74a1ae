SELECT (row_number() OVER (ORDER BY count(*) DESC, user_id NULLS FIRST))::INT AS rank,
       user_id, count(*) AS n_reviews
FROM reviews GROUP BY user_id QUALIFY rank <= 20
