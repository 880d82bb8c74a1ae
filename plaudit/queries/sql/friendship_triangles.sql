WITH closed AS (
    SELECT a.user_id, count(*) AS n
    FROM friends a JOIN friends b ON a.user_id = b.user_id AND a.friend_id < b.friend_id
    JOIN friends c ON c.user_id = a.friend_id AND c.friend_id = b.friend_id
    GROUP BY a.user_id
)
SELECT user_id, count(*) AS n_friends, coalesce(max(n), 0) AS n_triangles,
       n_triangles / nullif(n_friends * (n_friends - 1) / 2, 0) AS clustering
FROM friends LEFT JOIN closed USING (user_id) GROUP BY user_id
