SELECT business_id, sum(score)::BIGINT AS sentiment FROM hits GROUP BY business_id
