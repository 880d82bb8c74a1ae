SELECT user_id, count(*) AS n_reviews, (sum(coalesce(n_bytes, 0)) // count(*))::BIGINT AS avg_bytes,
       avg(coalesce(n_chars, 0)) AS avg_chars
FROM decoded GROUP BY user_id
