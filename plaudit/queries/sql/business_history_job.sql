WITH states AS (
    SELECT *, [name, address, city, state, postal_code, latitude, longitude, stars, review_count,
               categories] AS fields
    FROM (
        SELECT * FROM businesses
        UNION ALL BY NAME
        SELECT * FROM delivered_businesses WHERE n_fields = 11 AND business_id IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY business_id, delivered_at ORDER BY file_name DESC, line_no DESC
        ) = 1
    )
), changes AS (
    SELECT * FROM states
    QUALIFY fields IS DISTINCT FROM
        lag(fields) OVER (PARTITION BY business_id ORDER BY delivered_at NULLS FIRST)
), versions AS (
    SELECT business_id, (row_number() OVER oldest_first)::INT AS version, delivered_at AS valid_from,
           lead(delivered_at) OVER oldest_first AS valid_to, name, city, stars, categories
    FROM changes
    WINDOW oldest_first AS (PARTITION BY business_id ORDER BY delivered_at NULLS FIRST)
)
SELECT *, (
    SELECT count(DISTINCT review_id) FROM all_decoded
    WHERE all_decoded.business_id = versions.business_id AND coalesce(n_fields, 5) = 5
      AND review_ts >= coalesce(valid_from, '-infinity') AND review_ts < coalesce(valid_to, 'infinity')
) AS n_reviews
FROM versions
