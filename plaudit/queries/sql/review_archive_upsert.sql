SELECT review_id, user_id, business_id, review_text, review_date
FROM all_decoded WHERE coalesce(n_fields, 5) = 5 AND review_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY review_id
    ORDER BY seconds DESC NULLS LAST, review_text DESC NULLS LAST, user_id DESC NULLS LAST,
             business_id DESC NULLS LAST, review_date DESC NULLS LAST
) = 1
