SELECT side,
       (row_number() OVER (
           PARTITION BY side
           ORDER BY if(side = 'best', -sentiment, sentiment), business_id NULLS FIRST
       ) - 1)::INT AS rank,
       business_id, name, city, sentiment
FROM (SELECT *, unnest(['best', 'worst']) AS side FROM totals)
LEFT JOIN businesses USING (business_id) QUALIFY rank < 10
