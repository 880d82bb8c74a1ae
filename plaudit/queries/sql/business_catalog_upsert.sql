WITH versions AS (
    SELECT * FROM businesses
    UNION ALL BY NAME
    SELECT * FROM delivered_businesses WHERE n_fields = 11 AND business_id IS NOT NULL
), latest AS (
    SELECT * EXCLUDE (file_name, line_no, line, n_fields) FROM versions
    QUALIFY row_number() OVER (
        PARTITION BY business_id ORDER BY delivered_at DESC NULLS LAST, file_name DESC, line_no DESC
    ) = 1
), same AS (
    SELECT * EXCLUDE (delivered_at) FROM latest INTERSECT SELECT * FROM businesses
)
SELECT * EXCLUDE (delivered_at),
       CASE WHEN business_id NOT IN (SELECT business_id FROM businesses) THEN 'inserted'
            WHEN business_id IN (SELECT business_id FROM same) THEN 'unchanged'
            ELSE 'updated' END AS change,
       delivered_at
FROM latest
