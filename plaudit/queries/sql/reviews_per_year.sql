SELECT year, count(*) AS n_reviews, min(review_ts) AS first_review, max(review_ts) AS last_review
FROM decoded GROUP BY year
