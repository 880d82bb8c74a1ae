SELECT user_id, state, city, count(DISTINCT business_id) AS n_home,
       (sum(n_home) OVER (PARTITION BY user_id))::BIGINT AS n_businesses,
       count(*) OVER (PARTITION BY user_id) AS n_cities
FROM reviews JOIN businesses USING (business_id)
WHERE user_id IS NOT NULL AND city IS NOT NULL GROUP BY user_id, state, city
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY n_home DESC, state NULLS FIRST, city) = 1
