SELECT business_id, token, score FROM hits
