WITH users AS (
    SELECT user_id, (SELECT count(*) FROM friends WHERE friends.user_id = known.user_id) AS n
    FROM (SELECT user_id FROM reviews UNION SELECT node FROM endpoints) known
    WHERE user_id IS NOT NULL
)
SELECT CASE WHEN n = 0 THEN 0 ELSE (2 ^ floor(log2(n)))::BIGINT END AS friend_band,
       count(DISTINCT user_id) AS n_users, count(DISTINCT decoded.user_id) AS n_reviewers,
       count(row_no) AS n_reviews,
       avg(coalesce(n_chars, 0)) FILTER (row_no IS NOT NULL) AS avg_chars
FROM users LEFT JOIN decoded USING (user_id) GROUP BY friend_band
