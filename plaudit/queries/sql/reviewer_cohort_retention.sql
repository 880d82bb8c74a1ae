WITH members AS (
    SELECT user_id, year, min(year) OVER (PARTITION BY user_id) AS cohort_year
    FROM decoded WHERE user_id IS NOT NULL AND year IS NOT NULL
)
SELECT cohort_year, year, count(DISTINCT user_id) AS n_users, count(*) AS n_reviews,
       n_users / max(size) AS retention
FROM members
JOIN (SELECT cohort_year, count(DISTINCT user_id) AS size FROM members GROUP BY ALL)
USING (cohort_year)
GROUP BY cohort_year, year
