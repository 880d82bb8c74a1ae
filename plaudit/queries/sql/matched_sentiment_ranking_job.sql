SELECT row_number() OVER (ORDER BY sum(score) DESC, business_id NULLS FIRST) - 1 AS rank,
       business_id, sum(score)::BIGINT AS sentiment
FROM hits GROUP BY business_id
