SELECT review_id, user_id, business_id, review_ts, year FROM decoded
