SELECT review_id, user_id, business_id, review_ts, name, city, sentiment
FROM (SELECT DISTINCT ON (review_id, user_id, business_id, review_text, review_date) * FROM scored)
LEFT JOIN businesses USING (business_id)
