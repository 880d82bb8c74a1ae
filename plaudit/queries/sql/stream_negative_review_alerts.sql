SELECT business_id, review_ts::DATE - days_back::INT AS window_start, count(*) AS n_reviews,
       count(*) FILTER (sentiment < 0) AS n_negative
FROM (SELECT *, unnest(range(7)) AS days_back FROM scored)
WHERE business_id IS NOT NULL AND review_ts IS NOT NULL
GROUP BY 1, 2 HAVING n_negative >= 3 AND 2 * n_negative > n_reviews
