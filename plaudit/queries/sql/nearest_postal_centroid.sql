WITH centroids AS (
    SELECT postal_code, avg(latitude) AS latitude, avg(longitude) AS longitude
    FROM located WHERE postal_code IS NOT NULL GROUP BY postal_code
), nearest AS (
    SELECT business_id, b.postal_code AS suggested_code,
           round(12742000 * asin(sqrt(least(1,
               sin(radians(b.latitude - a.latitude) / 2) ^ 2
               + cos(radians(a.latitude)) * cos(radians(b.latitude))
                 * sin(radians(b.longitude - a.longitude) / 2) ^ 2))))::BIGINT AS distance_m
    FROM located a JOIN centroids b ON b.latitude BETWEEN a.latitude - 1 AND a.latitude + 1
    WHERE a.postal_code IS NULL AND distance_m <= 25000
    QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY distance_m, suggested_code) = 1
)
SELECT business_id, suggested_code, distance_m
FROM located LEFT JOIN nearest USING (business_id) WHERE postal_code IS NULL
