SELECT (row_number() OVER (ORDER BY count(*) DESC, categories NULLS FIRST))::INT AS rank,
       categories, count(*) AS n_businesses
FROM businesses GROUP BY categories QUALIFY rank <= 10
