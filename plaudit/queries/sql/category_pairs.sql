WITH counted AS (SELECT *, count(*) OVER (PARTITION BY category) AS n FROM listings)
SELECT a.category AS category_a, b.category AS category_b, count(*) AS n_businesses,
       count(*) * (SELECT count(DISTINCT business_id) FROM listings) / max(a.n * b.n) AS lift
FROM counted a JOIN counted b ON a.business_id = b.business_id AND a.category < b.category
GROUP BY 1, 2
