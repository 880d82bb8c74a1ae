SELECT state, city,
       (row_number() OVER (PARTITION BY state, city ORDER BY sentiment DESC, business_id) - 1)::INT
           AS rank,
       business_id, name, n_reviews, sentiment
FROM totals JOIN businesses USING (business_id) QUALIFY rank < 3
