WITH days AS (
    SELECT business_id, review_ts::DATE AS day, count(DISTINCT review_id) AS n_reviews,
           count(DISTINCT user_id) AS n_reviewers
    FROM decoded WHERE business_id IS NOT NULL AND review_ts IS NOT NULL GROUP BY ALL
)
SELECT d.*, coalesce(sum(e.n_reviews), 0)::BIGINT AS n_before
FROM days d LEFT JOIN days e
  ON e.business_id = d.business_id AND e.day BETWEEN d.day - 28 AND d.day - 1
GROUP BY ALL HAVING d.n_reviews >= 5 AND 28 * d.n_reviews >= 10 * n_before
