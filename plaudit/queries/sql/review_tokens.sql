SELECT review_id, business_id, coalesce(tokens, []) AS tokens
FROM decoded LEFT JOIN (
    SELECT row_no, list(token ORDER BY place) AS tokens FROM kept_words GROUP BY row_no
) USING (row_no)
