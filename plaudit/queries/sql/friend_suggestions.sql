WITH pairs AS (
    SELECT a.user_id, b.user_id AS candidate_id, count(*) AS n_mutual
    FROM friends a JOIN friends b ON a.friend_id = b.friend_id AND a.user_id != b.user_id
    GROUP BY 1, 2 HAVING count(*) >= 2
)
SELECT user_id,
       (row_number() OVER (PARTITION BY user_id ORDER BY n_mutual DESC, candidate_id))::INT AS rank,
       candidate_id, n_mutual
FROM pairs ANTI JOIN friends ON friends.user_id = pairs.user_id AND friend_id = candidate_id
QUALIFY rank <= 5
