SELECT review_id, business_id, words AS tokens FROM decoded
