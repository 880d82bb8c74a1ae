WITH visits AS (
    SELECT business_id, user_id, count(*) OVER (PARTITION BY business_id) AS size
    FROM reviews WHERE user_id IS NOT NULL AND business_id IS NOT NULL GROUP BY 1, 2
), pairs AS (
    SELECT a.business_id, b.business_id AS other_id, count(*) AS n_shared,
           count(*) / (max(a.size + b.size) - count(*)) AS similarity
    FROM visits a JOIN visits b ON a.user_id = b.user_id AND a.business_id != b.business_id
    GROUP BY 1, 2 HAVING count(*) >= 3
)
SELECT business_id,
       (row_number() OVER (
           PARTITION BY business_id ORDER BY similarity DESC, other_id))::INT AS rank,
       other_id, n_shared, similarity
FROM pairs QUALIFY rank <= 5
