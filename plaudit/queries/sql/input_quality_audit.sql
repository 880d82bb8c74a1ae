WITH review_checks AS (
    SELECT count(*) AS total,
           count(*) - count(user_id) AS null_user,
           count(*) - count(business_id) AS null_business,
           (SELECT count(business_id) FROM reviews ANTI JOIN businesses USING (business_id))
               AS unknown_business,
           count(*) - count(review_text) AS null_text,
           count(review_text) - count(text) AS undecodable_text,
           count(*) - count(review_ts) AS undated,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM reviews)) AS repeated_row,
           count(*) - count(DISTINCT review_id) AS repeated_id
    FROM decoded
), business_checks AS (
    SELECT count(*) AS total,
           count(*) - count(*) FILTER (stars BETWEEN 1 AND 5) AS bad_stars,
           count(*) - (SELECT count(*) FROM located) AS bad_location,
           count(*) - count(categories) AS null_categories,
           (SELECT count(*) FROM businesses ANTI JOIN reviews USING (business_id)) AS unreviewed
    FROM typed
), friendship_checks AS (
    SELECT count(*) AS total,
           count(*) FILTER (src IS NULL OR dst IS NULL) AS null_end,
           count(*) FILTER (src = dst) AS self_loop,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM friendships)) AS repeated_row
    FROM friendships
)
SELECT 'reviews' AS table_name, name AS check_name, value AS n_rows
FROM (UNPIVOT review_checks ON COLUMNS(*))
UNION ALL SELECT 'businesses', * FROM (UNPIVOT business_checks ON COLUMNS(*))
UNION ALL SELECT 'friendships', * FROM (UNPIVOT friendship_checks ON COLUMNS(*))
