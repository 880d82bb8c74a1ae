WITH pairs AS (
    SELECT review_id, a.token AS one, b.token AS two
    FROM all_words a JOIN all_words b ON a.row_no = b.row_no AND b.place = a.place + 1
    JOIN decoded ON decoded.row_no = a.row_no
), counts AS (
    SELECT one, two, sum(n) AS n, count(*) AS n_reviews, avg(rating) AS avg_rating
    FROM (SELECT review_id, one, two, count(*) AS n FROM pairs GROUP BY ALL)
    LEFT JOIN review_ratings USING (review_id) GROUP BY one, two
), lifted AS (
    SELECT *, n * sum(n) OVER () AS observed,
           sum(n) OVER (PARTITION BY one) * sum(n) OVER (PARTITION BY two) AS expected
    FROM counts
)
SELECT one || ' ' || two AS phrase, n::BIGINT AS n_occurrences, n_reviews,
       observed / expected AS lift, avg_rating, score AS lexicon_score
FROM lifted LEFT JOIN lexicon ON term = one || ' ' || two
WHERE n_reviews >= 5 AND observed >= 3 * expected
  AND NOT (one IN (FROM stopwords) AND two IN (FROM stopwords))
