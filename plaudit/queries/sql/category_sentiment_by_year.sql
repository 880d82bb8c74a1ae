SELECT category, year, count(*) AS n_reviews, count(DISTINCT business_id) AS n_businesses,
       avg(sentiment) AS avg_sentiment
FROM scored JOIN listings USING (business_id) WHERE year IS NOT NULL GROUP BY category, year
