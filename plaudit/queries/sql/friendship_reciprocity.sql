SELECT user_id, count(*) FILTER (names AND is_named) AS n_mutual,
       count(*) FILTER (NOT is_named) AS n_out_only, count(*) FILTER (NOT names) AS n_in_only,
       n_mutual / count(*) AS reciprocity
FROM (
    SELECT user_id,
           EXISTS (FROM friendships WHERE src = user_id AND dst = friend_id) AS names,
           EXISTS (FROM friendships WHERE dst = user_id AND src = friend_id) AS is_named
    FROM friends
)
GROUP BY user_id
