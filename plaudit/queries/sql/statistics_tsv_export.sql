SELECT 'years' AS export, year::VARCHAR AS group_key, count(*)::DOUBLE AS value_1,
       NULL::DOUBLE AS value_2
FROM decoded WHERE year IS NOT NULL GROUP BY year
UNION ALL
SELECT 'cities', nullif(city, ''), avg(stars), NULL FROM typed GROUP BY 2
UNION ALL
SELECT 'centroids', nullif(postal_code, ''), avg(latitude + 0 * longitude),
       avg(longitude + 0 * latitude)
FROM typed GROUP BY 2
