WITH weighted AS (
    SELECT business_id, token, count(*) AS n_occurrences,
           count(*) * ln((SELECT count(DISTINCT business_id) FROM kept_words)
                         / count(*) OVER (PARTITION BY token)) AS weight
    FROM kept_words WHERE business_id IS NOT NULL GROUP BY business_id, token
)
SELECT business_id,
       (row_number() OVER (
           PARTITION BY business_id ORDER BY round(weight, 9) DESC, token))::INT AS rank,
       token, n_occurrences, weight
FROM weighted QUALIFY rank <= 5
