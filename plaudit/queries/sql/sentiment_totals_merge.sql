SELECT business_id, count(*) AS n_reviews, sum(sentiment)::BIGINT AS sentiment,
       sum(if(delivered_at IS NULL, 0, all_scored.sentiment))::BIGINT AS sentiment_change
FROM all_scored WHERE coalesce(n_fields, 5) = 5 GROUP BY business_id
