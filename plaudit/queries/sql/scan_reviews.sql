SELECT review_id, user_id, business_id, review_text, review_date
FROM delivered_reviews WHERE trim(line, ' ' || chr(9)) != ''
