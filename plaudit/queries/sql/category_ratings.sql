SELECT category, row_number() OVER (ORDER BY count(*) DESC, category) AS rank,
       count(*) AS n_businesses, avg(stars) AS avg_stars
FROM listings JOIN typed USING (business_id) GROUP BY category
