SELECT CASE grouping(state, city, year) WHEN 0 THEN 'year' WHEN 1 THEN 'city' WHEN 3 THEN 'state'
            ELSE 'all' END AS level,
       state, city, year, count(*) AS n_reviews, count(DISTINCT user_id) AS n_reviewers,
       count(DISTINCT business_id) AS n_businesses
FROM decoded JOIN businesses USING (business_id)
GROUP BY ROLLUP (state, city, year) HAVING count(*) > 0
