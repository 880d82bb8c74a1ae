SELECT business_id, token FROM all_words
