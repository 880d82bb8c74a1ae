SELECT business_id, token FROM kept_words
