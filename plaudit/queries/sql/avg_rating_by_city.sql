SELECT city, count(*) AS n_businesses, count(stars) AS n_rated, avg(stars) AS avg_stars
FROM typed GROUP BY city
