SELECT business_id, max(review_count) AS declared, count(DISTINCT review_id) AS observed,
       CASE WHEN count(typed.business_id) = 0 THEN 'not_in_catalog'
            WHEN declared IS NULL THEN 'no_declared_count'
            WHEN observed = declared THEN 'equal'
            WHEN observed < declared THEN 'fewer' ELSE 'more' END AS status
FROM typed FULL JOIN reviews USING (business_id)
WHERE business_id IS NOT NULL GROUP BY business_id
