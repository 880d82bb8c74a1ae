SELECT review_id, n_chars, n_utf16, n_bytes FROM decoded
