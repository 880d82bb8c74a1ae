WITH pauses AS (
    SELECT user_id, review_ts,
           seconds - lag(seconds) OVER (PARTITION BY user_id ORDER BY seconds) AS pause
    FROM decoded WHERE user_id IS NOT NULL AND seconds IS NOT NULL
), numbered AS (
    SELECT *,
           count(*) FILTER (pause > 1800) OVER (PARTITION BY user_id ORDER BY review_ts) AS number
    FROM pauses
)
SELECT user_id, min(review_ts) AS session_start, max(review_ts) AS session_end,
       count(*) AS n_reviews
FROM numbered GROUP BY user_id, number
