SELECT business_id, if(score > 0, 'positive', 'negative') AS side,
       (row_number() OVER (
           PARTITION BY business_id, side ORDER BY abs(sum(score)) DESC, term))::INT AS rank,
       term, count(*) AS n_hits, sum(score)::BIGINT AS contribution
FROM hits WHERE business_id IS NOT NULL AND score != 0
GROUP BY business_id, term, score QUALIFY rank <= 3
