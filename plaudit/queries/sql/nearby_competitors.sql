WITH competitors AS (
    SELECT DISTINCT distances.*
    FROM distances JOIN listings a USING (business_id)
    JOIN listings b ON b.business_id = other_id AND a.category = b.category
    WHERE metres <= 500
)
SELECT business_id, count(other_id) AS n_competitors, min(metres) AS nearest_m,
       avg(other_stars) AS competitor_stars
FROM located LEFT JOIN competitors USING (business_id) GROUP BY business_id
