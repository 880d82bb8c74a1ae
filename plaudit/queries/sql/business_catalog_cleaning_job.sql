WITH given AS (
    SELECT business_id, state, nullif(trim(city, ' '), '') AS spelling, lower(spelling) AS town,
           latitude, longitude
    FROM typed
), readings AS (
    SELECT * FROM (
        SELECT business_id, state, town, 'ok' AS reading, latitude, longitude FROM given
        UNION ALL SELECT business_id, state, town, 'swapped', longitude, latitude FROM given
    )
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude != 0 OR longitude != 0)
), spellings AS (
    SELECT state, town, spelling AS city FROM given GROUP BY state, town, spelling
    QUALIFY row_number() OVER (PARTITION BY state, town ORDER BY count(*) DESC, spelling) = 1
), centres AS (
    SELECT state, town, list(latitude ORDER BY latitude)[(count(*) + 1) // 2] AS north,
           list(longitude ORDER BY longitude)[(count(*) + 1) // 2] AS east
    FROM readings WHERE reading = 'ok' GROUP BY state, town HAVING count(*) >= 5
), judged AS (
    SELECT business_id, latitude, longitude,
           CASE WHEN north IS NULL OR 12742 * asin(sqrt(least(1,
                    sin(radians(latitude - north) / 2) ^ 2
                    + cos(radians(latitude)) * cos(radians(north))
                      * sin(radians(longitude - east) / 2) ^ 2))) <= 100 THEN reading
                WHEN reading = 'ok' THEN 'far' END AS verdict
    FROM readings r LEFT JOIN centres c ON r.town = c.town AND r.state IS NOT DISTINCT FROM c.state
    WHERE verdict IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY business_id ORDER BY list_position(['ok', 'swapped', 'far'], verdict)) = 1
)
SELECT business_id, city, j.latitude, j.longitude, coalesce(verdict, 'missing') AS location
FROM given g LEFT JOIN judged j USING (business_id)
LEFT JOIN spellings s ON g.town = s.town AND g.state IS NOT DISTINCT FROM s.state
