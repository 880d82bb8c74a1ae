WITH RECURSIVE found(user_id, hops, nearest_source) USING KEY (user_id) AS (
    SELECT user_id, 0, user_id FROM (
        SELECT user_id FROM reviews WHERE user_id IS NOT NULL
        GROUP BY user_id ORDER BY count(*) DESC, user_id LIMIT 20
    )
    UNION ALL
    SELECT friend_id, min(hops) + 1, min(nearest_source)
    FROM found JOIN friends USING (user_id)
    WHERE friend_id NOT IN (SELECT user_id FROM recurring.found) GROUP BY friend_id
)
SELECT * FROM (SELECT DISTINCT user_id FROM friends) FULL JOIN found USING (user_id)
