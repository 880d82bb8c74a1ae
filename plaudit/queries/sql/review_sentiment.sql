SELECT review_id, business_id, n_tokens, n_hits, sentiment FROM scored
