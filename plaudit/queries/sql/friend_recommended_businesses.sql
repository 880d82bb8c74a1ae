WITH opinions AS (
    SELECT user_id, business_id, sum(sentiment) AS total
    FROM scored WHERE business_id IS NOT NULL GROUP BY ALL
), candidates AS (
    SELECT friends.user_id, business_id, count(*) AS n_friends, sum(total)::BIGINT AS sentiment
    FROM friends JOIN opinions ON opinions.user_id = friend_id AND total > 0
    GROUP BY 1, 2 HAVING count(*) >= 2
)
SELECT user_id,
       (row_number() OVER (
           PARTITION BY user_id ORDER BY n_friends DESC, sentiment DESC, business_id))::INT AS rank,
       business_id, n_friends, sentiment
FROM candidates ANTI JOIN opinions USING (user_id, business_id) QUALIFY rank <= 5
