WITH visits AS (
    SELECT user_id, business_id, min(seconds) AS visited FROM decoded
    WHERE user_id IS NOT NULL AND business_id IS NOT NULL AND seconds IS NOT NULL GROUP BY ALL
), delays AS (
    SELECT v.user_id, v.business_id, min(v.visited - w.visited) AS delay
    FROM visits v JOIN friends USING (user_id)
    JOIN visits w ON w.user_id = friend_id AND w.business_id = v.business_id
    WHERE w.visited < v.visited
    GROUP BY ALL
)
SELECT business_id, count(*) AS n_reviewers, count(delay) AS n_after_friend,
       count(*) FILTER (delay <= 2592000) AS n_within_30_days
FROM visits LEFT JOIN delays USING (user_id, business_id) GROUP BY business_id
