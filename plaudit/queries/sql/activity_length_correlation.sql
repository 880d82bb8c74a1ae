WITH users AS (
    SELECT count(*) AS x, sum(coalesce(n_bytes, 0)) // count(*) AS y,
           avg(coalesce(n_chars, 0)) AS avg_chars, sum(coalesce(n_utf16, 0)) AS units
    FROM decoded GROUP BY user_id
), centred AS (
    SELECT *, sum(x) OVER () // count(*) OVER () AS cx, x - cx AS dx,
           y - sum(units) OVER () // sum(x) OVER () AS dy
    FROM users
)
SELECT count(*) AS n_users, max(cx)::BIGINT AS avg_reviews,
       sum(dx * dy) / nullif(sqrt(sum(dx * dx) * sum(dy * dy)), 0) AS report_pcc,
       nullif(corr(x, avg_chars), 'NaN') AS pearson
FROM centred
