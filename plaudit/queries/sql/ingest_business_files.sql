WITH checked AS MATERIALIZED (
    SELECT *, CASE WHEN n_fields != 11 THEN 'field_count'
                   WHEN business_id IS NULL THEN 'no_id'
                   WHEN latitude NOT SIMILAR TO '-?[0-9]+(\.[0-9]+)?'
                        OR longitude NOT SIMILAR TO '-?[0-9]+(\.[0-9]+)?'
                        OR stars NOT SIMILAR TO '-?[0-9]+(\.[0-9]+)?'
                        OR review_count NOT SIMILAR TO '[0-9]{1,18}'
                   THEN 'bad_number' ELSE 'ok' END AS status
    FROM delivered_businesses
)
SELECT file_name, status, business_id, name, address, city, state, postal_code,
       latitude::DOUBLE AS latitude, longitude::DOUBLE AS longitude, stars::DOUBLE AS stars,
       review_count::BIGINT AS review_count, categories
FROM checked WHERE status = 'ok'
UNION ALL BY NAME
SELECT file_name, status, line AS rejected_line FROM checked WHERE status != 'ok'
