WITH sums AS (
    SELECT business_id, sum(last_score) AS by_last, sum(all_scores) AS by_all
    FROM all_words ANTI JOIN own_stopwords ON token = word
    JOIN (
        SELECT term, arg_max(score, line_no) AS last_score, sum(score) AS all_scores
        FROM own_terms GROUP BY term
    ) ON token = term
    GROUP BY business_id
)
SELECT reviewed.business_id, coalesce(by_last, 0)::BIGINT AS sentiment_last,
       by_all::BIGINT AS sentiment_all
FROM (SELECT DISTINCT business_id FROM reviews) reviewed
LEFT JOIN sums ON reviewed.business_id IS NOT DISTINCT FROM sums.business_id
