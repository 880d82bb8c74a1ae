SELECT rating, ['negative', 'neutral', 'positive'][sign(sentiment) + 2] AS polarity,
       count(*) AS n_reviews, count(*) / sum(count(*)) OVER (PARTITION BY rating) AS share
FROM scored JOIN review_ratings USING (review_id) GROUP BY rating, polarity
