WITH months AS (
    SELECT business_id, date_trunc('month', review_ts)::DATE AS month, count(*) AS n_reviews,
           sum(sentiment)::BIGINT AS sentiment
    FROM scored WHERE business_id IS NOT NULL AND review_ts IS NOT NULL GROUP BY 1, 2
)
SELECT m.*, sum(e.sentiment)::BIGINT AS running_sentiment,
       sum(e.sentiment) FILTER (date_diff('month', e.month, m.month) < 12)
       / sum(e.n_reviews) FILTER (date_diff('month', e.month, m.month) < 12) AS trailing_avg
FROM months m JOIN months e ON e.business_id = m.business_id AND e.month <= m.month GROUP BY ALL
