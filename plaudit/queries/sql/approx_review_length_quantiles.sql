SELECT year, count(*) AS n_reviews,
       min(length) FILTER (100 * place >= 50 * n) AS p50,
       min(length) FILTER (100 * place >= 90 * n) AS p90,
       min(length) FILTER (100 * place >= 99 * n) AS p99
FROM (
    SELECT year, coalesce(n_chars, 0) AS length, count(*) OVER (PARTITION BY year) AS n,
           row_number() OVER (PARTITION BY year ORDER BY length) AS place
    FROM decoded
)
GROUP BY year
