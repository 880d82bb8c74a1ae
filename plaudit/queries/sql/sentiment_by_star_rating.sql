SELECT stars, count(DISTINCT business_id) AS n_businesses, count(*) AS n_reviews,
       avg(sentiment) AS avg_sentiment, median(sentiment) AS median_sentiment,
       avg((sentiment < 0)::INT) AS negative_share
FROM scored JOIN typed USING (business_id) GROUP BY stars
