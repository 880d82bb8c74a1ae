SELECT business_id, name, city, count(row_no) AS n_reviews, count(DISTINCT user_id) AS n_reviewers,
       count(*) FILTER (sentiment > 0) AS n_positive, count(*) FILTER (sentiment < 0) AS n_negative,
       coalesce(sum(sentiment), 0)::BIGINT AS sentiment, avg(scored.sentiment) AS avg_sentiment,
       min(review_ts) AS first_review, max(review_ts) AS last_review
FROM businesses LEFT JOIN scored USING (business_id) GROUP BY business_id, name, city
