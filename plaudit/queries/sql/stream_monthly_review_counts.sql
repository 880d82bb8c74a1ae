SELECT date_trunc('month', review_ts)::DATE AS month, count(*) AS n_reviews,
       avg(coalesce(n_chars, 0)) AS avg_chars, max(review_ts) AS last_review
FROM decoded GROUP BY 1
