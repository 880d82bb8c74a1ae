SELECT review_id, user_id, business_id, text, n_chars, n_utf16, n_bytes, review_ts, year
FROM decoded
