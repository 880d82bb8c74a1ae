WITH arrived AS (
    SELECT delivered_at, review_ts FROM all_decoded WHERE n_fields = 5
), judged AS (
    SELECT *, (SELECT max(review_ts) FROM arrived e WHERE e.delivered_at < arrived.delivered_at)
              - INTERVAL 7 DAY AS cutoff
    FROM arrived
)
SELECT delivered_at, cutoff,
       count(review_ts) - count(*) FILTER (review_ts < cutoff) AS n_timely,
       count(*) FILTER (review_ts < cutoff) AS n_late, count(*) - count(review_ts) AS n_undated
FROM judged GROUP BY delivered_at, cutoff
