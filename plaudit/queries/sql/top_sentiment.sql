SELECT (row_number() OVER (ORDER BY sentiment DESC, business_id NULLS FIRST) - 1)::INT AS rank,
       business_id, sentiment
FROM totals QUALIFY rank < 10
