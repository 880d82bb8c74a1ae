WITH opinions AS (SELECT user_id, business_id, avg(sentiment) AS opinion FROM scored GROUP BY ALL)
SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS n_shared,
       count(*) FILTER (sign(a.opinion) = sign(b.opinion)) AS n_agreeing,
       avg(abs(a.opinion - b.opinion)) AS avg_gap
FROM friends JOIN opinions a USING (user_id)
JOIN opinions b ON b.user_id = friend_id AND b.business_id = a.business_id
WHERE a.user_id < b.user_id GROUP BY 1, 2
