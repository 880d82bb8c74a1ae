SELECT (row_number() OVER (ORDER BY count(*) DESC, business_id NULLS FIRST))::INT AS rank,
       business_id, count(*) AS n_reviews
FROM reviews GROUP BY business_id QUALIFY rank <= 10
